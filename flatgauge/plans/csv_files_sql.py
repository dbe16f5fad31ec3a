"""DuckDB reference query for the CSV export round trip."""

from flatgauge.plans.cleaning_sql import CLEANED_LISTINGS
from flatgauge.plans.inputs_sql import CATEGORY_COLUMNS, render_per_column

EXPORTED_LISTINGS = f"""SELECT * REPLACE ({render_per_column(CATEGORY_COLUMNS, "nullif(@, '') AS @")}) FROM ({CLEANED_LISTINGS})"""
