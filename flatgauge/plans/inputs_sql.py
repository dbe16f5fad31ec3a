"""DuckDB SQL for the shared input views. It reuses none of the Spark code, so it serves as an independent check."""

CATEGORY_COLUMNS = (
    "mahalle, oda_sayisi, bina_yasi, bulundugu_kat, kat_sayisi, balkon, asansor, otopark, esyali, "
    "site_icerisinde, kullanim_durumu, tapu_durumu, isinma"
)
AMENITIES = "balkon, asansor, otopark, esyali, site_icerisinde"
KEPT_COLUMNS = (
    "mahalle, fiyat, net_m2, oda_sayisi, bina_yasi, bulundugu_kat, kat_sayisi, banyo_sayisi, "
    f"{AMENITIES}, kullanim_durumu, tapu_durumu, isinma"
)
SCRAPED_COLUMNS = (
    "evin_durumu, il, ilce, mahalle, baslik, fiyat, ilan_no, emlak_tipi, brut_m2, net_m2, oda_sayisi, bina_yasi, "
    f"bulundugu_kat, kat_sayisi, banyo_sayisi, {AMENITIES}, kullanim_durumu, tapu_durumu, isinma, ilan_sahibi, "
    "telefon_is, telefon_cep, url, tarih"
)
TEXT_COLUMNS = f"evin_durumu, il, ilce, baslik, emlak_tipi, {CATEGORY_COLUMNS}, ilan_sahibi, telefon_is, telefon_cep, url"
ENCODED_NUMERIC_COLUMNS = "net_m2, oda_sayisi, salon_sayisi, toplam_oda, bina_yasi, bulundugu_kat, kat_sayisi, banyo_sayisi"
DERIVED_FEATURES = "m2_per_room, room_density, bath_per_room, floor_ratio, is_top_floor, is_ground_floor, is_new, is_old"
PLAIN_FEATURES = f"{ENCODED_NUMERIC_COLUMNS}, {AMENITIES}, {DERIVED_FEATURES}"

# Strings treated as missing values.
MISSING_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA', "
    "'#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)


def render_per_column(columns: str, template: str, separator: str = ", ") -> str:
    """Render the template for each column in a comma-separated list, replacing ``@`` with the column name."""
    return separator.join(template.replace("@", name) for name in columns.split(", "))


def unpivot_sql(
    source: str, columns: str, value_type: str, id_columns: str = "NULL AS nothing"
) -> str:
    """Build a query that unpivots the columns into one (column_name, v) row per value."""
    names = render_per_column(columns, "'@'")
    values = render_per_column(columns, f"@::{value_type}")
    return f"SELECT {id_columns}, unnest([{names}]) AS column_name, unnest([{values}]) AS v FROM ({source})"


def unpivot_outer_sql(source: str, columns: str, value_type: str) -> str:
    """Unpivot like ``unpivot_sql``, with ``present`` set to true. An empty source yields one null row per column."""
    names = f"""SELECT unnest([{render_per_column(columns, "'@'")}]) AS column_name"""
    return f"FROM ({names}) LEFT JOIN ({unpivot_sql(source, columns, value_type, 'true AS present')}) USING (column_name)"


def strip_sql(text: str) -> str:
    whitespace = r"[\t-\r\x85\pZ]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def correlation(a: str, b: str) -> str:
    non_null = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"CASE WHEN min({a}) {non_null} < max({a}) {non_null} AND min({b}) {non_null} < max({b}) {non_null} THEN corr({a}, {b}) END"


def fences(value: str) -> str:
    q1 = f"quantile_cont({value}::DOUBLE, 0.25)"
    q3 = f"quantile_cont({value}::DOUBLE, 0.75)"
    return f"{q1} - 1.5 * ({q3} - {q1}) AS lower_fence, {q3} + 1.5 * ({q3} - {q1}) AS upper_fence"


def deduplicate_sql(source: str, order_by: str) -> str:
    return f"""
        FROM (FROM ({source}) QUALIFY row_number() OVER (PARTITION BY ilan_no ORDER BY {order_by}) = 1)
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY {order_by}) = 1"""


def _floor_band_sql(column: str, first_code: int) -> str:
    text = strip_sql(f"l.{column}")
    number = f"try_cast(ltrim({text}, '+') AS DOUBLE)"
    return f"""
        CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') AND {number} >= 1
        THEN {first_code} + CASE WHEN {number} >= 30 THEN 6 ELSE floor(({number} - 1) / 5)::INT END END"""


def transform_sql(source: str, id_columns: str) -> str:
    return f"""
        SELECT {id_columns}, fiyat, net_m2, rooms.oda_sayisi, salon_sayisi, toplam_oda, age.ordinal_code AS bina_yasi,
               coalesce(own.ordinal_code, {_floor_band_sql("bulundugu_kat", 2)}) AS bulundugu_kat,
               coalesce(total.ordinal_code, {_floor_band_sql("kat_sayisi", 0)}) AS kat_sayisi,
               banyo_sayisi, {render_per_column(AMENITIES, "CASE @ WHEN 'Evet' THEN true WHEN 'Hayır' THEN false END AS @")},
               'isinma_' || heating_group AS isinma_dummy, 'mahalle_' || mahalle AS mahalle_dummy
        FROM ({source}) l
        LEFT JOIN room_layouts rooms ON rooms.raw_label = l.oda_sayisi
        LEFT JOIN heating_groups heating ON heating.raw_label = l.isinma
        LEFT JOIN (FROM ordinal_codes WHERE field_name = 'bina_yasi') age ON age.raw_label = l.bina_yasi
        LEFT JOIN (FROM ordinal_codes WHERE field_name = 'bulundugu_kat') own
               ON own.raw_label = {strip_sql("l.bulundugu_kat")}
        LEFT JOIN (FROM ordinal_codes WHERE field_name = 'kat_sayisi') total
               ON total.raw_label = {strip_sql("l.kat_sayisi")}"""


FLOOR_AND_AGE_FEATURES = """
    bulundugu_kat / nullif(kat_sayisi, 0) AS floor_ratio,
    ((bulundugu_kat = kat_sayisi) IS TRUE)::INT AS is_top_floor, ((bulundugu_kat = 0) IS TRUE)::INT AS is_ground_floor,
    ((bina_yasi = 0) IS TRUE)::INT AS is_new, ((bina_yasi >= 4) IS TRUE)::INT AS is_old"""


def engineer_features_sql(source: str) -> str:
    return f"""
        SELECT * EXCLUDE (fiyat), CASE WHEN fiyat >= 0 THEN ln(1 + fiyat::DOUBLE) END AS fiyat_log,
               net_m2 / nullif(toplam_oda, 0) AS m2_per_room, toplam_oda / nullif(net_m2, 0) AS room_density,
               banyo_sayisi / nullif(toplam_oda, 0) AS bath_per_room, {FLOOR_AND_AGE_FEATURES}
        FROM ({source})"""


FEED = "SELECT DISTINCT * FROM listing_feed"
CLEANED = deduplicate_sql("FROM listings", "seq")
TRANSFORMED = transform_sql(CLEANED, "seq")
ENGINEERED = engineer_features_sql(TRANSFORMED)
PRICED = f"FROM ({ENGINEERED}) WHERE fiyat_log IS NOT NULL"
