"""Declared schemas of the input tables, as ``{column: Spark SQL type}``."""

from collections.abc import Mapping

from flatgauge.columns import AMENITIES, ORDINAL_COLUMNS

SCRAPED_SCHEMA = {
    "evin_durumu": "string",
    "il": "string",
    "ilce": "string",
    "mahalle": "string",
    "baslik": "string",
    "fiyat": "bigint",
    "ilan_no": "bigint",
    "emlak_tipi": "string",
    "brut_m2": "double",
    "net_m2": "bigint",
    "oda_sayisi": "string",
    **dict.fromkeys(ORDINAL_COLUMNS, "string"),
    "banyo_sayisi": "double",
    **dict.fromkeys(AMENITIES, "string"),
    "kullanim_durumu": "string",
    "tapu_durumu": "string",
    "isinma": "string",
    "ilan_sahibi": "string",
    "telefon_is": "string",
    "telefon_cep": "string",
    "url": "string",
    "tarih": "timestamp",
}

LISTING_FEED_SCHEMA = {
    "feed_seq": "bigint",
    "received_at": "timestamp",
    **SCRAPED_SCHEMA,
}

PRICE_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "body_json": "string",
}

# Request body fields. Building age and floors are sent as ordinal codes, and heating as its group label.
REQUEST_FIELDS = {
    "net_m2": "double",
    "oda_sayisi": "double",
    "salon_sayisi": "bigint",
    "banyo_sayisi": "double",
    **dict.fromkeys(ORDINAL_COLUMNS, "bigint"),
    **dict.fromkeys(AMENITIES, "boolean"),
    "isinma": "string",
    "mahalle": "string",
}

LOOKUP_SCHEMAS = {
    "room_layouts": {
        "raw_label": "string",
        "oda_sayisi": "double",
        "salon_sayisi": "int",
        "toplam_oda": "double",
    },
    "heating_groups": {"raw_label": "string", "heating_group": "string"},
    "ordinal_codes": {
        "field_name": "string",
        "raw_label": "string",
        "ordinal_code": "int",
    },
    "form_options": {
        "field_name": "string",
        "option_label": "string",
        "ordinal_code": "int",
    },
}


def to_ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in schema.items())


def columns_of_type(schema: Mapping[str, str], *type_names: str) -> list[str]:
    return [name for name, type_name in schema.items() if type_name in type_names]
