"""Declarative model of the vault objects and their sources. New objects need no loader code."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from hubwright.functions.columns import quote
from hubwright.functions.hashing import digest, hash_input


@dataclass(frozen=True)
class KeySource:
    """A business key column and the context (source system) that issued its ids."""

    table: str
    column: str
    context: str

    def qualified(self) -> Column:
        """Concatenate context and id into a key as unique as the hash key but much smaller."""
        return hash_input(F.lit(self.context), quote(self.column))

    def hashed(self) -> Column:
        return digest(self.qualified())


@dataclass(frozen=True)
class Hub:
    """A hub with one row per business key and context."""

    name: str
    hash_key: str
    business_key: str
    sources: tuple[KeySource, ...]

    parents = ()

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hash_key,)

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(source.table for source in self.sources))


@dataclass(frozen=True)
class LinkEnd:
    """A link's reference to a hub. Each source produces its own link rows.

    Rows with a null id are dropped if `required` is set. Otherwise, null is hashed like any id.
    """

    hub: Hub
    sources: tuple[KeySource, ...]
    required: bool = True


@dataclass(frozen=True)
class ChildKey:
    """A dependent child key: a number that distinguishes occurrences of the same relationship."""

    name: str
    column: str


@dataclass(frozen=True)
class Link:
    """A link with one row per combination of hub keys and child keys in its source table."""

    name: str
    hash_key: str
    ends: tuple[LinkEnd, ...]
    fallback_source: str
    child_keys: tuple[ChildKey, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hash_key,)

    @property
    def parents(self) -> tuple[Hub, ...]:
        return tuple(end.hub for end in self.ends)

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.ends[0].sources[0].table,)

    def required_columns(self, sources: tuple[KeySource, ...]) -> list[str]:
        """Return the columns that must be non-null for a link row, given one source per end."""
        id_columns = [
            source.column for end, source in zip(self.ends, sources) if end.required
        ]
        return id_columns + [child.column for child in self.child_keys]


@dataclass(frozen=True)
class Evidence:
    """A match column: under `rule`, identities with equal values resolve to the same person."""

    rule: str
    identity: KeySource
    column: str


@dataclass(frozen=True)
class SameAsLink:
    """A same-as link with one row per rule and matching identity pair from different contexts."""

    name: str
    hash_key: str
    hub: Hub
    evidence: tuple[Evidence, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hash_key,)

    @property
    def parents(self) -> tuple[Hub, ...]:
        return (self.hub,)

    @property
    def pair(self) -> tuple[str, str]:
        """The column names for the smaller (left) and larger (right) hub key."""
        return f"{self.hub.hash_key}_left", f"{self.hub.hash_key}_right"

    @property
    def identities(self) -> tuple[KeySource, ...]:
        return tuple(dict.fromkeys(evidence.identity for evidence in self.evidence))

    @property
    def contexts(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(identity.context for identity in self.identities))

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(identity.table for identity in self.identities))


@dataclass(frozen=True)
class Satellite:
    """A satellite with one row per change to its parent's attributes.

    Attributes are inferred from the source schema at load time, excluding the parent's key
    columns, lineage columns and `ignored` columns. With `linked_only`, a link satellite excludes
    source rows that produce no link row.
    """

    name: str
    parent: Hub | Link
    table: str
    ignored: tuple[str, ...] = ()
    linked_only: bool = False

    @property
    def hash_key(self) -> str:
        return self.parent.hash_key

    @property
    def key(self) -> tuple[str, ...]:
        return (self.hash_key, "load_datetime")

    @property
    def parents(self) -> tuple[Hub | Link, ...]:
        return (self.parent,)

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    @property
    def key_sources(self) -> tuple[KeySource, ...]:
        """The source id columns that make up the parent's key."""
        if isinstance(self.parent, Link):
            return tuple(end.sources[0] for end in self.parent.ends)
        return tuple(
            source for source in self.parent.sources if source.table == self.table
        )[:1]

    @property
    def child_keys(self) -> tuple[ChildKey, ...]:
        return self.parent.child_keys if isinstance(self.parent, Link) else ()

    @property
    def context(self) -> str:
        return self.key_sources[0].context


VaultObject = Hub | Link | SameAsLink | Satellite

CRM_CUSTOMER = KeySource("crm_customers", "crm_customer_id", "CRM")
ERP_CUSTOMER = KeySource("erp_customers", "erp_customer_id", "ERP")
ECOMMERCE_CUSTOMER = KeySource(
    "ecommerce_customers", "ecommerce_customer_id", "ECOMMERCE"
)
LOYALTY_CUSTOMER = KeySource("loyalty_customers", "loyalty_customer_id", "LOYALTY")
ORDER_CUSTOMERS = (
    KeySource("erp_orders", "erp_customer_id", "ERP"),
    KeySource("erp_orders", "customer_id", "ECOMMERCE"),
)
ORDER = KeySource("erp_orders", "order_id", "ERP")
PAYMENT_ORDER = KeySource("erp_payments", "order_id", "ERP")

HUB_CUSTOMER = Hub(
    "hub_customer",
    "customer_hk",
    "customer_bk",
    (
        CRM_CUSTOMER,
        ERP_CUSTOMER,
        ECOMMERCE_CUSTOMER,
        LOYALTY_CUSTOMER,
        *ORDER_CUSTOMERS,
    ),
)
HUB_ORDER = Hub("hub_order", "order_hk", "order_bk", (ORDER, PAYMENT_ORDER))
HUB_PRODUCT = Hub(
    "hub_product",
    "product_hk",
    "product_bk",
    (KeySource("ecommerce_products", "product_id", "ECOMMERCE"),),
)
HUB_SELLER = Hub(
    "hub_seller",
    "seller_hk",
    "seller_bk",
    (KeySource("ecommerce_sellers", "seller_id", "ECOMMERCE"),),
)

LINK_CUSTOMER_ORDER = Link(
    "link_customer_order",
    "customer_order_hk",
    (
        LinkEnd(HUB_CUSTOMER, ORDER_CUSTOMERS),
        LinkEnd(HUB_ORDER, (ORDER,), required=False),
    ),
    fallback_source="erp",
)
LINK_ORDER_PAYMENT = Link(
    "link_order_payment_occurrence",
    "order_payment_hk",
    (LinkEnd(HUB_ORDER, (PAYMENT_ORDER,)),),
    fallback_source="erp",
    child_keys=(ChildKey("payment_sequence_bk", "payment_sequential"),),
)


def _build_order_line_end(
    hub: Hub, column: str, context: str, required: bool = False
) -> LinkEnd:
    """Build a link end for the separate order line job, with `order_items` as the only source."""
    sources = (KeySource("order_items", column, context),)
    return LinkEnd(replace(hub, sources=sources), sources, required)


LINK_ORDER_ITEM = Link(
    "link_order_item",
    "order_item_hk",
    (
        _build_order_line_end(HUB_ORDER, "order_id", "ERP", required=True),
        _build_order_line_end(HUB_PRODUCT, "product_id", "ECOMMERCE"),
        _build_order_line_end(HUB_SELLER, "seller_id", "ECOMMERCE"),
    ),
    fallback_source="erp",
    child_keys=(ChildKey("item_sequence_bk", "order_item_id"),),
)
SAME_AS_CUSTOMER = SameAsLink(
    "same_as_link_customer",
    "same_as_customer_hk",
    HUB_CUSTOMER,
    (
        Evidence("EXACT_CPF", CRM_CUSTOMER, "cpf"),
        Evidence("EXACT_CPF", ERP_CUSTOMER, "cpf"),
        Evidence("EXACT_EMAIL", CRM_CUSTOMER, "email"),
        Evidence("EXACT_EMAIL", ERP_CUSTOMER, "invoice_email"),
        Evidence("EXACT_EMAIL", ECOMMERCE_CUSTOMER, "email_address"),
    ),
)

SAT_CUSTOMER_CRM = Satellite("sat_customer_crm", HUB_CUSTOMER, "crm_customers")
SAT_CUSTOMER_ERP = Satellite("sat_customer_erp", HUB_CUSTOMER, "erp_customers")
SAT_CUSTOMER_ECOMMERCE = Satellite(
    "sat_customer_ecommerce", HUB_CUSTOMER, "ecommerce_customers"
)
SAT_CUSTOMER_LOYALTY = Satellite(
    "sat_customer_loyalty", HUB_CUSTOMER, "loyalty_customers"
)
SAT_ORDER = Satellite(
    "sat_order_erp", HUB_ORDER, "erp_orders", ignored=("customer_id", "erp_customer_id")
)
SAT_ORDER_PAYMENT = Satellite(
    "sat_order_payment_erp", LINK_ORDER_PAYMENT, "erp_payments", ignored=("payment_id",)
)
SAT_PRODUCT = Satellite("sat_product_ecommerce", HUB_PRODUCT, "ecommerce_products")
SAT_SELLER = Satellite("sat_seller_ecommerce", HUB_SELLER, "ecommerce_sellers")
SAT_ORDER_ITEM = Satellite(
    "sat_order_item", LINK_ORDER_ITEM, "order_items", linked_only=True
)

HUBS = (HUB_CUSTOMER, HUB_ORDER, HUB_PRODUCT, HUB_SELLER)
CUSTOMER_SATELLITES = (
    SAT_CUSTOMER_CRM,
    SAT_CUSTOMER_ERP,
    SAT_CUSTOMER_ECOMMERCE,
    SAT_CUSTOMER_LOYALTY,
)
SATELLITES = (
    *CUSTOMER_SATELLITES,
    SAT_ORDER,
    SAT_ORDER_PAYMENT,
    SAT_PRODUCT,
    SAT_SELLER,
)
SATELLITE_BY_TABLE = {satellite.table: satellite for satellite in SATELLITES}

# Objects covered by a full load, followed by those loaded by the order line job.
RAW_VAULT = (
    *HUBS,
    LINK_CUSTOMER_ORDER,
    LINK_ORDER_PAYMENT,
    SAME_AS_CUSTOMER,
    *SATELLITES,
)
ORDER_LINE_OBJECTS = (*LINK_ORDER_ITEM.parents, LINK_ORDER_ITEM, SAT_ORDER_ITEM)
OBJECTS_BY_NAME = {
    item.name: item for item in (*RAW_VAULT, LINK_ORDER_ITEM, SAT_ORDER_ITEM)
}


def find_object(name: str) -> VaultObject:
    if name not in OBJECTS_BY_NAME:
        raise ValueError(
            f"There is no vault object {name}; choose one of {', '.join(OBJECTS_BY_NAME)}"
        )
    return OBJECTS_BY_NAME[name]


def get_source_tables(*objects: VaultObject) -> list[str]:
    """Return the distinct source table names for the given objects."""
    return list(dict.fromkeys(table for item in objects for table in item.tables))


def depth(item: VaultObject) -> int:
    """Return an object's depth in the dependency graph, or 0 if it has no parents."""
    return max((depth(parent) + 1 for parent in item.parents), default=0)
