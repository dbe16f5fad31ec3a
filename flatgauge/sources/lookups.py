"""Small lookup tables used by the encoders and request validation rules."""

from functools import cached_property

from pyspark.sql import Row, SparkSession

from flatgauge.columns import ONE_HOT_FAMILIES
from flatgauge.frames import collect_bounded
from flatgauge.sources import files
from flatgauge.sources.schemas import LOOKUP_SCHEMAS, to_ddl
from flatgauge.sources.standard_labels import STANDARD_TABLES
from flatgauge.sources.tables import table_path

# Whether to fall back to the standard labels when the data directory lacks a room, heating or ordinal code table.
STANDARD_LABELS_KEY = "spark.flatgauge.standardLabels"

# Lookup tables are maintained by hand and do not grow with the data. They are inlined as literals in the query plan.
MAX_LOOKUP_ROWS = 10_000


class Lookups:
    """Lookup tables for a data directory, each loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, options_path: str | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._options_path = options_path

    def _load(self, name: str, path: str | None = None) -> list[Row]:
        path = path or table_path(self._data_dir, name)
        schema = LOOKUP_SCHEMAS[name]
        if files.exists(self._spark, path):
            df = self._spark.read.schema(to_ddl(schema)).parquet(path)
            return collect_bounded(df, MAX_LOOKUP_ROWS, f"rows in {name}")
        if name not in STANDARD_TABLES:
            raise FileNotFoundError(path)
        if self._spark.conf.get(STANDARD_LABELS_KEY, "false") != "true":
            raise FileNotFoundError(
                f"{path} does not exist. Set {STANDARD_LABELS_KEY}=true to use the standard labels"
            )
        return [Row(*schema)(*values) for values in STANDARD_TABLES[name]]

    @cached_property
    def _room_layouts(self) -> list[Row]:
        return self._load("room_layouts")

    @cached_property
    def _ordinal_codes(self) -> list[Row]:
        return self._load("ordinal_codes")

    @cached_property
    def heating_groups(self) -> dict[str, str]:
        return {
            row.raw_label: row.heating_group for row in self._load("heating_groups")
        }

    @cached_property
    def offered_labels(self) -> dict[str, list[str]]:
        """Allowed heating groups and neighbourhoods, from the request form options or the table at ``options_path``."""
        options = self._load("form_options", self._options_path)
        return {
            name: [row.option_label for row in options if row.field_name == name]
            for name in ONE_HOT_FAMILIES
        }

    def room_counts(self, column: str) -> dict[str, float]:
        """Map each known room label to its value in ``column``, one of the three room count columns."""
        return {row.raw_label: row[column] for row in self._room_layouts}

    def ordinal_codes(self, field: str) -> dict[str, int]:
        return {
            row.raw_label: row.ordinal_code
            for row in self._ordinal_codes
            if row.field_name == field
        }
