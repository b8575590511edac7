"""Table contracts: columns, warehouse types, text length limits, keys and foreign keys.

One contract per star table drives the warehouse DDL, the typed staging casts and the
length and key checks, so the three never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    sql_type: str  # declared warehouse type, e.g. "varchar(20)", "int", "timestamp_ntz"

    @property
    def spark_type(self) -> str:
        """The Spark type that holds the column's values (varchar is held as string)."""
        return "string" if self.sql_type.startswith("varchar") else self.sql_type

    @property
    def max_chars(self) -> int | None:
        if self.sql_type.startswith("varchar("):
            return int(self.sql_type[len("varchar(") : -1])
        return None


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]
    key: str
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> referenced table
    audit_column: str | None = None  # first-load timestamp, stamped on insert only

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def data_columns(self) -> list[str]:
        """Columns the transform produces (everything but the audit column)."""
        return [c.name for c in self.columns if c.name != self.audit_column]

    @property
    def attributes(self) -> list[str]:
        """Data columns other than the key: what an upsert overwrites."""
        return [c for c in self.data_columns if c != self.key]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)

    def ddl(self, qualified_name: str) -> str:
        cols = ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)
        return f"CREATE TABLE IF NOT EXISTS {qualified_name} ({cols}) USING parquet"


def _cols(spec: str) -> tuple[Column, ...]:
    out = []
    for part in spec.split(","):
        name, sql_type = part.split(maxsplit=1)
        out.append(Column(name.strip(), sql_type.strip()))
    return tuple(out)


# The warehouse star schema: declared types and text limits of the four tables.
DIM_CUSTOMERS = TableContract(
    "dim_customers",
    _cols(
        "customer_id varchar(20), first_name varchar(100), last_name varchar(100),"
        " email varchar(255), state varchar(2), signup_date date, has_valid_email boolean,"
        " loaded_at timestamp_ntz"
    ),
    key="customer_id",
    audit_column="loaded_at",
)
DIM_PRODUCTS = TableContract(
    "dim_products",
    _cols(
        "product_id varchar(20), product_name varchar(255), category varchar(100),"
        " unit_price double, loaded_at timestamp_ntz"
    ),
    key="product_id",
    audit_column="loaded_at",
)
DIM_DATE = TableContract(
    "dim_date",
    _cols(
        "date_key int, date date, year int, month int, day int, quarter int,"
        " day_of_week varchar(10)"
    ),
    key="date_key",
)
FACT_ORDERS = TableContract(
    "fact_orders",
    _cols(
        "order_id varchar(20), customer_id varchar(20), product_id varchar(20), date_key int,"
        " quantity int, unit_price_at_order double, line_total double,"
        " quantity_was_imputed boolean, loaded_at timestamp_ntz"
    ),
    key="order_id",
    foreign_keys={"customer_id": "dim_customers", "product_id": "dim_products", "date_key": "dim_date"},
    audit_column="loaded_at",
)

STAR = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE, FACT_ORDERS)
STAR_BY_NAME = {t.name: t for t in STAR}

# Raw landed tables: business columns (all text) and the two landing columns.
RAW_COLUMNS = {
    "raw_customers": ["customer_id", "first_name", "last_name", "email", "state", "signup_date"],
    "raw_products": ["product_id", "product_name", "category", "unit_price"],
    "raw_orders": ["order_id", "customer_id", "product_id", "quantity", "order_date", "unit_price_at_order"],
}
LANDING_COLUMNS = ["landed_at", "source_file"]
RAW_KEYS = {"raw_customers": "customer_id", "raw_products": "product_id", "raw_orders": "order_id"}
