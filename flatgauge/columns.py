"""Column names and column groups for the listing tables."""

ROW_ID = "seq"
PRICE = "fiyat"
TARGET = "fiyat_log"

# A scraped record duplicates an earlier one if it has the same listing number or, failing that, the same URL.
DEDUP_KEYS = ("ilan_no", "url")

# Balcony, lift, parking, furnished, gated community.
AMENITIES = ("balkon", "asansor", "otopark", "esyali", "site_icerisinde")

# Building age, the flat's floor and the number of floors in the building.
ORDINAL_COLUMNS = ("bina_yasi", "bulundugu_kat", "kat_sayisi")

# Scraped columns dropped during cleaning, grouped by reason.
METADATA_COLUMNS = (
    "baslik",
    "ilan_no",
    "ilan_sahibi",
    "telefon_is",
    "telefon_cep",
    "url",
    "tarih",
)
CONSTANT_COLUMNS = ("evin_durumu", "il", "ilce", "emlak_tipi")
REDUNDANT_COLUMNS = ("brut_m2",)
DROPPED_COLUMNS = METADATA_COLUMNS + CONSTANT_COLUMNS + REDUNDANT_COLUMNS

RETAINED_COLUMNS = (
    "mahalle",
    PRICE,
    "net_m2",
    "oda_sayisi",
    *ORDINAL_COLUMNS,
    "banyo_sayisi",
    *AMENITIES,
    "kullanim_durumu",
    "tapu_durumu",
    "isinma",
)

# Scraped numeric columns that are measures rather than identifiers.
MEASURE_COLUMNS = (PRICE, "brut_m2", "net_m2", "banyo_sayisi")

# Heating group and neighbourhood. ``<family>_dummy`` holds the name of the row's active one-hot column.
ONE_HOT_FAMILIES = ("isinma", "mahalle")
DUMMY_COLUMNS = tuple(f"{family}_dummy" for family in ONE_HOT_FAMILIES)

ROOM_COLUMNS = ("oda_sayisi", "salon_sayisi", "toplam_oda")
ENCODED_NUMERIC_COLUMNS = ("net_m2", *ROOM_COLUMNS, *ORDINAL_COLUMNS, "banyo_sayisi")
ENCODED_COLUMNS = (PRICE, *ENCODED_NUMERIC_COLUMNS, *AMENITIES, *DUMMY_COLUMNS)

DERIVED_FEATURES = (
    "m2_per_room",
    "room_density",
    "bath_per_room",
    "floor_ratio",
    "is_top_floor",
    "is_ground_floor",
    "is_new",
    "is_old",
)

# Model input features, excluding the one-hot columns.
SCALAR_FEATURES = (*ENCODED_NUMERIC_COLUMNS, *AMENITIES, *DERIVED_FEATURES)
