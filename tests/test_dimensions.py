from __future__ import annotations

from demandcast.operators.dimensions import (
    count_depot_sales,
    mean_prices,
    parse_depots,
    parse_products,
    price_products,
    compute_town_activity,
)
from demandcast.schema import DEPOTS_SCHEMA, PRODUCTS_SCHEMA
from demandcast.session import create_local_df
from tests.support import collect_sorted, make_sale, create_sales_df

# Missing weights are imputed with 300, the mean of the six parseable weights.
NAMES = {
    "Roll 2p 125g AAA 1": (125, 2, 62, "AAA"),
    "Loaf 1Kg BBB 2": (1000, 1, 1000, "BBB"),
    "Milk 500ml CCC 3": (500, 1, 500, "CCC"),
    "Plain DDD 4": (300, 1, 300, "DDD"),
    "Cake 1.5kg EEE 5": (300, 1, 300, "EEE"),
    "Mix\t4p 100g 200g FFF  6 ": (100, 4, 25, "FFF"),
    "Bulk 2KG GGG 7": (300, 1, 300, "GGG"),
    "Odd 3kkg HHH 8": (3, 1, 3, "HHH"),
    "50g Snack 6p250g 9g": (300, 1, 300, "6p250g"),
    "Dip 0p 72g Xml 10": (72, 0, None, "Xg"),
    "Solo": (300, 1, 300, None),
    None: (300, 1, 300, None),
}


def test_parses_attributes_from_product_names(spark):
    parsed_df = parse_products(
        create_local_df(spark, enumerate(NAMES), PRODUCTS_SCHEMA)
    )
    actual = collect_sorted(
        parsed_df, "product_id", "weight", "pieces", "weight_per_piece", "brand"
    )
    assert [row[1:] for row in actual] == list(NAMES.values())


def test_price_is_mean_unit_price_with_nulls_imputed_from_catalog_mean(spark):
    amounts = [
        (1, 10.0, 1),
        (1, 60.0, 3),
        (1, 0.0, 0),
        (2, 5.0, 1),
        (3, 7.0, 0),
        (99, 1000.0, 1),
    ]
    sales_df = create_sales_df(
        spark,
        [
            make_sale(3, 1.0, product_id=p, sales_amount=a, units_sold=u)
            for p, a, u in amounts
        ],
    )
    catalog_df = create_local_df(
        spark, [(product_id, "Plain") for product_id in (1, 2, 3, 4)], PRODUCTS_SCHEMA
    )
    priced_df = price_products(parse_products(catalog_df), mean_prices(sales_df))
    assert collect_sorted(priced_df, "product_id", "price") == [
        (1, 15.0),
        (2, 5.0),
        (3, 10.0),
    ]


def test_price_rounds_half_to_even_despite_floating_point_error(spark):
    prices_df = create_local_df(
        spark,
        [(1, 1.00005 + 1e-13), (2, 1.00015 - 1e-13)],
        "product_id bigint, price double",
    )
    attributes_df = create_local_df(spark, [(1, "a"), (2, "b")], PRODUCTS_SCHEMA)
    assert collect_sorted(price_products(attributes_df, prices_df)) == [
        (1, 1.0),
        (2, 1.0002),
    ]


def test_depots_in_same_town_share_town_sales_count(spark):
    towns = ["2001 North", "02001 Nord", " 2001", "2002 South", "2001-North"]
    depots_df = parse_depots(
        create_local_df(
            spark,
            [(n, town, None) for n, town in enumerate(towns, start=1)],
            DEPOTS_SCHEMA,
        )
    )
    sales_df = create_sales_df(
        spark, [make_sale(3, None, depot_id=depot_id) for depot_id in (1, 1, 2, 5, 77)]
    )
    assert collect_sorted(
        compute_town_activity(count_depot_sales(sales_df), depots_df)
    ) == [(1, 2001, 3), (2, 2001, 3), (3, 2001, 3)]
