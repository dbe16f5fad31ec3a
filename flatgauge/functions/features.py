"""Target and derived feature expressions, shared by training, scoring and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expm1, log1p, rint, try_divide, when

# Ordinal codes for floor groups and for the age bands "0-5 years" and "21-25 years".
BASEMENT_CODE = 0
GROUND_CODE = 1
NEW_BUILDING_CODE = 0
FIRST_OLD_BUILDING_CODE = 4


def log_price(price: Column) -> Column:
    """Return ln(1 + rent), or null for a negative rent."""
    return when(price >= 0, log1p(price))


def inverse_log_price(log_rent: Column) -> Column:
    """Convert log rent back to rent, rounded half-to-even to an integer."""
    return rint(expm1(log_rent)).try_cast("bigint")


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def room_features(zero_if_undefined: bool = False) -> dict[str, Column]:
    """Build ratio features from area, room count and bathroom count.

    In training, a zero denominator yields null. In serving (``zero_if_undefined``), any denominator that is not
    positive yields 0.
    """

    def safe_divide(numerator: str, denominator: str) -> Column:
        ratio = try_divide(numerator, denominator)
        return (
            when(col(denominator) > 0, ratio).otherwise(0.0)
            if zero_if_undefined
            else ratio
        )

    return {
        "m2_per_room": safe_divide("net_m2", "toplam_oda"),
        "room_density": safe_divide("toplam_oda", "net_m2"),
        "bath_per_room": safe_divide("banyo_sayisi", "toplam_oda"),
    }


def floor_features(ground_code: int = BASEMENT_CODE) -> dict[str, Column]:
    """Build features for the flat's floor position within its building.

    The two ordinal codes are compared directly even though their scales differ, and models are trained
    with ``is_ground_floor`` flagging the basement group. Pass ``GROUND_CODE`` to flag actual ground floors.
    """
    floor_code = col("bulundugu_kat")
    floor_count_code = col("kat_sayisi")
    return {
        "floor_ratio": try_divide(floor_code, floor_count_code),
        "is_top_floor": to_indicator(floor_code == floor_count_code),
        "is_ground_floor": to_indicator(floor_code == ground_code),
    }


def age_features() -> dict[str, Column]:
    age = col("bina_yasi")
    return {
        "is_new": to_indicator(age == NEW_BUILDING_CODE),
        "is_old": to_indicator(age >= FIRST_OLD_BUILDING_CODE),
    }


def derived_features(zero_if_undefined: bool = False) -> dict[str, Column]:
    return {**room_features(zero_if_undefined), **floor_features(), **age_features()}
