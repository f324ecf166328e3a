"""Column lists, schemas and documented value ranges. Nothing is ever inferred from the data."""

from datetime import datetime

EVENT_COLUMNS = (
    "id",
    "user_id",
    "event_type",
    "product_id",
    "category",
    "price",
    "country",
    "event_time",
)
EVENT_SCHEMA = (
    "id bigint, user_id bigint, event_type string, product_id bigint, category string, "
    "price double, country string, event_time string"
)
DELIVERY_SCHEMA = (
    f"arrival_id bigint, batch_no int, received_at timestamp_ntz, {EVENT_SCHEMA}"
)

# The main job's rollup dimensions and the corresponding array fields in a run record.
DIMENSIONS = ("country", "category")
ROLLUP_LISTS = tuple(f"by_{dimension}" for dimension in DIMENSIONS)

# The documented values and ranges of the event columns; ranges are inclusive.
EVENT_TYPES = ("view", "click", "add_to_cart", "purchase")
CATEGORIES = (
    "electronics",
    "books",
    "clothing",
    "home",
    "sport",
    "beauty",
    "toys",
    "auto",
    "food",
    "garden",
)
COUNTRIES = ("RU", "US", "DE", "CN", "BR")
PRICE_RANGE = (0.01, 1000.0)
TIME_RANGE = (datetime(2024, 1, 1), datetime(2024, 12, 31))

_MEASURES = "events: bigint, unique_users: bigint, revenue: double"

# The fields of a JSON run record.
RUN_FIELDS = {
    "mode": "string",
    "master": "string",
    "input": "string",
    "wall_clock_sec": "double",
    "total_rows": "bigint",
    "effective_config": "map<string, string>",
    "by_country": f"array<struct<country: string, {_MEASURES}, avg_price: double>>",
    "by_category": f"array<struct<category: string, {_MEASURES}>>",
}

# Maps each run record field to its table column name.
RUN_COLUMNS = {name: name for name in RUN_FIELDS} | {
    "mode": "run_mode",
    "input": "input_path",
}
RUN_SCHEMA = ", ".join(
    f"{RUN_COLUMNS[name]} {dtype}" for name, dtype in RUN_FIELDS.items()
)
LEDGER_SCHEMA = (
    f"run_id bigint, results_dir string, finished_at timestamp_ntz, {RUN_SCHEMA}"
)

# The settings stored in a run record, and the placeholder for unset values.
PARALLELISM_SETTING = "spark.sparkContext.defaultParallelism"
RECORDED_SETTINGS = (
    "spark.master",
    "spark.app.name",
    "spark.driver.memory",
    "spark.executor.memory",
    "spark.executor.cores",
    "spark.cores.max",
    "spark.default.parallelism",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
    PARALLELISM_SETTING,
)
UNSET = "<default>"
