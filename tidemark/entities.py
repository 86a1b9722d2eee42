"""The six retail entities and everything the pipeline needs to know about them.

One :class:`EntitySpec` drives ingestion (which bronze fields are typed),
validation (rules), hashing, current-state keys, repair and the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class EntitySpec:
    name: str                                  # feed name, e.g. "orders"
    columns: tuple[tuple[str, str], ...]       # silver (typed) columns, key first
    bronze_types: dict[str, str] = field(default_factory=dict)  # non-string bronze fields
    required: tuple[str, ...] = ()             # not-NULL rules for non-DELETE rows
    non_negative: tuple[str, ...] = ()         # >= 0 rules for non-DELETE rows
    hash_columns: tuple[str, ...] = ()         # record_hash input, in order
    repair_trim: tuple[str, ...] = ()          # text trimmed when recovered
    repair_required: tuple[str, ...] = ()      # extra not-NULL rules on repair
    dimension_drop: tuple[str, ...] = ()       # state columns left out of the dimension
    files_per_batch: int = 1                   # bronze micro-batch size

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def surrogate_key(self) -> str:
        """Dimension surrogate key column, e.g. ``category_key``."""
        return self.key.replace("_id", "_key")

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def bronze_columns(self) -> list[tuple[str, str]]:
        return [(c, self.bronze_types.get(c, "string")) for c, _ in self.columns]

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def dimension_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.dimension_drop]


DEPARTMENTS = EntitySpec(
    name="departments",
    columns=(("department_id", "bigint"), ("department_name", "string")),
    required=("department_id", "department_name"),
    hash_columns=("department_id", "department_name"),
    repair_trim=("department_name",),
)

CATEGORIES = EntitySpec(
    name="categories",
    columns=(("category_id", "bigint"), ("category_department_id", "bigint"),
             ("category_name", "string")),
    bronze_types={"category_id": "bigint", "category_department_id": "bigint"},
    required=("category_id", "category_department_id", "category_name"),
    non_negative=("category_department_id",),
    hash_columns=("category_id", "category_department_id", "category_name"),
    repair_trim=("category_name",),
    files_per_batch=3,
)

PRODUCTS = EntitySpec(
    name="products",
    columns=(("product_id", "bigint"), ("product_category_id", "bigint"),
             ("product_name", "string"), ("product_description", "string"),
             ("product_price", "decimal(10,2)"), ("product_image", "string")),
    bronze_types={"product_price": "double"},
    required=("product_id", "product_name", "product_price", "product_category_id"),
    non_negative=("product_price",),
    hash_columns=("product_id", "product_name", "product_description", "product_price",
                  "product_category_id", "product_image"),
    repair_trim=("product_name",),
)

CUSTOMERS = EntitySpec(
    name="customers",
    columns=(("customer_id", "bigint"), ("customer_fname", "string"),
             ("customer_lname", "string"), ("customer_email", "string"),
             ("customer_password", "string"), ("customer_street", "string"),
             ("customer_city", "string"), ("customer_state", "string"),
             ("customer_zipcode", "bigint")),
    bronze_types={"customer_id": "bigint", "customer_zipcode": "bigint"},
    required=("customer_id", "customer_email", "customer_zipcode"),
    non_negative=("customer_zipcode",),
    hash_columns=("customer_id", "customer_fname", "customer_lname", "customer_email",
                  "customer_street", "customer_city", "customer_state", "customer_zipcode"),
    repair_trim=("customer_fname",),
    repair_required=("customer_fname", "customer_lname"),
    dimension_drop=("customer_password",),
)

ORDERS = EntitySpec(
    name="orders",
    columns=(("order_id", "bigint"), ("order_date", "date"),
             ("order_customer_id", "bigint"), ("order_status", "string")),
    required=("order_id", "order_date", "order_customer_id", "order_status"),
    hash_columns=("order_id", "order_date", "order_customer_id", "order_status"),
)

ORDER_ITEMS = EntitySpec(
    name="order_items",
    columns=(("order_item_id", "bigint"), ("order_item_order_id", "bigint"),
             ("order_item_product_id", "bigint"), ("order_item_quantity", "bigint"),
             ("order_item_subtotal", "decimal(10,2)"),
             ("order_item_product_price", "decimal(10,2)")),
    required=("order_item_id", "order_item_order_id", "order_item_product_id",
              "order_item_quantity", "order_item_subtotal", "order_item_product_price"),
    non_negative=("order_item_quantity", "order_item_subtotal", "order_item_product_price"),
    hash_columns=("order_item_id", "order_item_order_id", "order_item_product_id",
                  "order_item_quantity", "order_item_subtotal", "order_item_product_price"),
)

ENTITIES: dict[str, EntitySpec] = {e.name: e for e in
                                   (DEPARTMENTS, CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS)}
