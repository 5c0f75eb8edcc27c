"""Schemas of all input tables, as mappings from column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# The text fields of a stored listing, in column order.
LISTING_FIELDS = (
    "url",
    "url_full",
    "name",
    "price",
    "item_condition",
    "shipping",
    "located_in",
    "last_price",
    "us_price",
    "return_policy",
    "description_url",
    "category",
    "authenticity",
    "money_back",
    "seller_positive_feedback",
    "seller_feedback_comments",
    "seller_item_sold",
    "seller_all_feedback_url",
    "trending",
    "stock",
    "brand",
    "watchers",
)

# Maximum stored length of each field, in code points. Unlisted fields are never truncated.
MAX_FIELD_LENGTHS = {
    "url": 255,
    "name": 500,
    "price": 32,
    "item_condition": 255,
    "shipping": 255,
    "located_in": 255,
    "last_price": 32,
    "us_price": 32,
    "return_policy": 255,
    "category": 255,
    "authenticity": 128,
    "money_back": 128,
    "seller_positive_feedback": 128,
    "seller_item_sold": 32,
    "trending": 24,
    "stock": 255,
    "brand": 255,
    "watchers": 24,
}

# The fields of a product from either shop.
PRODUCT_FIELDS = (
    "title",
    "price",
    "brand",
    "manufacturer",
    "category",
    "category_display",
    "description",
)

LINK_SCHEMA: Schema = {
    "id": "bigint",
    "url": "string",
    "name": "string",
    "url_txt": "string",
}
RAW_LISTING_SCHEMA: Schema = {"id": "bigint", **dict.fromkeys(LISTING_FIELDS, "string")}

# Seller-provided attributes of an item to be priced.
OFFER_SCHEMA: Schema = {
    "name": "string",
    "brand": "string",
    "item_condition": "string",
    "shipping": "double",
    "located_in": "string",
    "return_policy": "int",
    "money_back": "int",
    "seller_item_sold": "double",
    "trending": "int",
}

# Schema of the cleaned CSV lot consumed by the feature jobs, in file column order.
CLEANED_LOT_SCHEMA: Schema = {
    "id": "bigint",
    "name": "string",
    "price": "double",
    "item_condition": "string",
    "shipping": "double",
    "located_in": "string",
    "return_policy": "int",
    "category": "string",
    "money_back": "int",
    "seller_item_sold": "double",
    "trending": "int",
    "brand": "string",
    "price_boxcox": "double",
    "price_log": "double",
}

_FETCH_SCHEMA: Schema = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "html": "string",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "item_pages": _FETCH_SCHEMA,
    "browse_pages": {**_FETCH_SCHEMA, "menu_section": "string"},
    "shop_pages": {**_FETCH_SCHEMA, "shop": "string", "page_kind": "string"},
    "search_pages": {**_FETCH_SCHEMA, "search_term": "string"},
    "menu_pages": {**_FETCH_SCHEMA, "site": "string", "menu_section": "string"},
    "page_links": LINK_SCHEMA,
    "scrape_links": LINK_SCHEMA,
    "scraped_links": RAW_LISTING_SCHEMA,
    "export_files": {"file_path": "string", "file_text": "string"},
    "priced_listings": {
        "listing_id": "bigint",
        "price": "double",
        "category": "string",
        **OFFER_SCHEMA,
    },
    "price_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        **OFFER_SCHEMA,
    },
    "countries": {"list_order": "bigint", "country": "string"},
    "stop_words": {"word": "string"},
}


def feature_lot_schema(title_feature: str) -> Schema:
    """Return the schema of the CSV lot that a feature job writes for training, in file column order."""
    return {
        "listing_id": "bigint",
        title_feature: "int",
        "category": "int",
        "item_condition": "double",
        "brand": "double",
        "located_in": "double",
        "shipping": "double",
        "return_policy": "int",
        "money_back": "int",
        "seller_item_sold": "double",
        "trending": "int",
        "price": "double",
        "price_log": "double",
    }


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
