"""Schemas for all input and staging tables, with mappings to the fields in the raw files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

INTEGER = "bigint"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
FLAG = "boolean"
TEXT = "string"

Columns = Mapping[str, str]

# Data lake directory for order exports.
EXPORT_SOURCE = "orders"


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class ExportTable:
    """A record type in an order export and its staging table schema.

    Records are the elements of the JSON array called `name`, which is nested under a `parent` record,
    under the document's `included` object for lookups, or otherwise at the document root. Each column is read
    from the field of the same name unless overridden in `paths`; a path ending in `[]` denotes an array.
    """

    name: str
    key: str
    fields: Columns
    paths: Mapping[str, str] = field(default_factory=dict)
    parent: ExportTable | None = None
    is_lookup: bool = False

    source = EXPORT_SOURCE
    pattern = f"{EXPORT_SOURCE}/*.json"

    @property
    def lineage(self) -> list[ExportTable]:
        """The ancestor tables, outermost first, followed by this table."""
        return [*(self.parent.lineage if self.parent else []), self]

    @property
    def values(self) -> Columns:
        """The columns read from the export: this table's key, its ancestors' keys and its fields."""
        return {
            self.key: INTEGER,
            **{table.key: INTEGER for table in self.lineage},
            **self.fields,
        }

    @property
    def columns(self) -> Columns:
        """The staging schema. `source_file` identifies the export and `pos` is the record's position in it."""
        return {self.key: INTEGER, "source_file": TEXT, "pos": "int", **self.values}

    def version_columns(self, *names: str) -> Columns:
        """Return the columns that identify a record version, plus those in `names`."""
        return {
            name: self.columns[name]
            for name in (self.key, "source_file", "pos", *names)
        }

    def path(self, column: str) -> str:
        return self.paths.get(column, column)


@dataclass(frozen=True)
class TillTable:
    """A delimited point-of-sale (POS) feed. CSV headers match column names unless overridden in `headers`."""

    name: str
    delimiter: str
    fields: Columns
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def source(self) -> str:
        return self.name

    @property
    def pattern(self) -> str:
        """The glob pattern for the feed's files in the data lake."""
        return f"{self.source}/*.csv"

    @property
    def columns(self) -> Columns:
        return {"source_file": TEXT, **self.fields}


_ADDRESS_PATHS = {
    f"{address_type}_{part}": f"{address_type}_address.{part}"
    for address_type in ("delivery", "invoice")
    for part in (
        "last_name",
        "first_name",
        "street1",
        "street2",
        "street3",
        "city",
        "postal_code",
        "country_name",
    )
}

ORDERS = ExportTable(
    "orders",
    key="order_id",
    fields={
        "event_id": INTEGER,
        "order_status_id": INTEGER,
        "channel_id": INTEGER,
        "language_code": TEXT,
        "creation_date": TEXT,
        "validation_date": TEXT,
        "amend_date": TEXT,
        "validation_user": TEXT,
        "revision_user": TEXT,
        "is_secondary_market": FLAG,
        "has_related_orders": FLAG,
        "related_order_ids": TEXT,
        "customer_id": INTEGER,
        "ext_id": TEXT,
        **dict.fromkeys(_ADDRESS_PATHS, TEXT),
        "external_reference_id": TEXT,
        "external_reference_source": TEXT,
    },
    paths={
        "language_code": "language",
        "related_order_ids": "related_order_ids[]",
        "customer_id": "customer.customer_id",
        "ext_id": "customer.external_id",
        **_ADDRESS_PATHS,
        "external_reference_id": "external_references.id",
        "external_reference_source": "external_references.source",
    },
)

PRODUCTS = ExportTable(
    "products",
    key="order_product_id",
    parent=ORDERS,
    fields={
        "amount_excl_tax": MONEY,
        "amount_inc_tax": MONEY,
        "fidelity_points": INTEGER,
        "show_code": TEXT,
        "product_price_id": INTEGER,
        "product_type_id": INTEGER,
        "is_cancelled": FLAG,
    },
)

TICKETS = ExportTable(
    "tickets",
    key="ticket_id",
    parent=PRODUCTS,
    fields={
        "bar_code": TEXT,
        "category_id": INTEGER,
        "session_id": INTEGER,
        "amount": MONEY,
        "ticket_status_id": INTEGER,
        "ticket_format_id": INTEGER,
        "seat_id": INTEGER,
        "gate": TEXT,
        "stand": TEXT,
        "seat_level": TEXT,
        "stairs": TEXT,
        "seat_row": TEXT,
        "seat_number": TEXT,
        "creation_date": TEXT,
        "amend_date": TEXT,
    },
    paths={
        "seat_id": "seats.seat_id",
        "gate": "seats.gate",
        "stand": "seats.stand",
        "seat_level": "seats.level",
        "stairs": "seats.stairs",
        "seat_row": "seats.row",
        "seat_number": "seats.number",
    },
)

CHARGES = ExportTable(
    "charges",
    key="charge_id",
    parent=ORDERS,
    fields={"delivery_mode_id": INTEGER, "amount": MONEY},
)

PAYMENTS = ExportTable(
    "payments",
    key="payment_id",
    parent=ORDERS,
    fields={
        "payment_type_id": INTEGER,
        "payment_time": TEXT,
        "amount": MONEY,
        "is_cancelled": FLAG,
    },
    paths={"payment_id": "id", "payment_time": "date"},
)

SESSIONS = ExportTable(
    "sessions",
    key="id",
    is_lookup=True,
    fields={
        "competition_id": INTEGER,
        "name": TEXT,
        "label": TEXT,
        "start_at": TEXT,
        "end_at": TEXT,
        "final_schedule_set": FLAG,
        "information": TEXT,
        "is_active": FLAG,
        "is_away": FLAG,
        "session_type_id": INTEGER,
        "venue_id": INTEGER,
        "home_team_id": INTEGER,
        "secondary_market": TEXT,
        "trial_id": TEXT,
    },
)

VENUES = ExportTable(
    "venues",
    key="id",
    is_lookup=True,
    fields={
        "code": TEXT,
        "name": TEXT,
        "label": TEXT,
        "capacity": INTEGER,
        "information": TEXT,
    },
)

EVENTS = ExportTable(
    "events",
    key="id",
    is_lookup=True,
    fields=dict.fromkeys(
        ("code", "name", "label", "start_date", "end_date", "year", "event_type_code"),
        TEXT,
    ),
)

COMPETITIONS = ExportTable(
    "competitions",
    key="id",
    is_lookup=True,
    fields={"code": TEXT, "name": TEXT, "label": TEXT},
)

TEAMS = ExportTable("teams", key="id", is_lookup=True, fields={"name": TEXT})

CONCESSIONS = TillTable(
    "fb_transactions",
    delimiter=",",
    fields={
        "transaction_id": TEXT,
        "match_id": TEXT,
        "date_match": TEXT,
        "ext_id": TEXT,
        "famille": TEXT,
        "quantite": INTEGER,
        "prix_unitaire": MONEY,
        "montant": MONEY,
        "moyen_paiement": TEXT,
    },
)

SHOP = TillTable(
    "boutique_ventes_avoirs",
    delimiter=";",
    fields={
        "ligne_ligne": TEXT,
        "vente_vente": TEXT,
        "vente_date": TEXT,
        "ext_id": TEXT,
        "ligne_famille": TEXT,
        "ligne_designation": TEXT,
        "ligne_quantite": INTEGER,
        "ligne_total": TEXT,
    },
    # Headers match the shop's POS export exactly, including the lowercase e in VENTe_client.
    headers={
        "vente_vente": "VENTE_vente",
        "vente_date": "VENTE_date",
        "ext_id": "VENTe_client",
        "ligne_ligne": "LIGNE_ligne",
        "ligne_famille": "LIGNE_Famille",
        "ligne_designation": "LIGNE_Designation",
        "ligne_quantite": "LIGNE_Quantite",
        "ligne_total": "LIGNE_Total",
    },
)

TRANSACTION_TABLES = (ORDERS, PRODUCTS, TICKETS, CHARGES, PAYMENTS)
LOOKUP_TABLES = (SESSIONS, VENUES, EVENTS, COMPETITIONS, TEAMS)
EXPORT_TABLES = TRANSACTION_TABLES + LOOKUP_TABLES
TILL_TABLES = (CONCESSIONS, SHOP)
STAGING_TABLES = EXPORT_TABLES + TILL_TABLES

# Staging table names for directories shared with other datasets, where "orders" would be ambiguous.
QUALIFIED_NAMES = {
    ORDERS.name: "ticket_orders",
    PRODUCTS.name: "order_products",
    CHARGES.name: "order_charges",
    PAYMENTS.name: "order_payments",
    SESSIONS.name: "match_sessions",
    SHOP.name: "boutique_lines",
}

SCENARIO_REQUESTS = {
    "request_id": INTEGER,
    "requested_at": "timestamp_ntz",
    "opponent": TEXT,
    "competition_name": TEXT,
    "venue_name": TEXT,
    "match_month": "int",
    "is_weekend": FLAG,
}

MODEL_REPLIES = {
    "reply_id": INTEGER,
    "replied_at": "timestamp_ntz",
    "period": TEXT,
    "request_id": INTEGER,
    "http_status": "int",
    "body": TEXT,
}

SOURCE_FILES = {
    "file_path": TEXT,
    "modified_at": "timestamp_ntz",
    "http_status": "int",
    "content_type": TEXT,
    "content": "binary",
}


def qualified_name(table: ExportTable | TillTable) -> str:
    return QUALIFIED_NAMES.get(table.name, table.name)
