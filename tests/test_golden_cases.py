"""Small hand-built inputs with known answers for every report, and edge cases of the models."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.functions import strip, to_whole_number
from tillroll.operators import business, quality, reports, stage

# Fourteen sales of three products, each by a different customer, with the
# customer's age: (date, customer, age, article, price, channel name).
SALES = [
    ("2020-01-07", "bd4991af", 52, "111565001", "5.03", "online market"),
    ("2020-01-08", "b4486669", 44, "156231001", "3.36", "store"),
    ("2020-01-16", "4d67e3bc", 39, "153115020", "10.15", "store"),
    ("2020-01-18", "44f2f2cd", 50, "156231001", "5.63", "store"),
    ("2020-01-29", "abdcb5ae", 34, "156231001", "8.46", "store"),
    ("2020-02-06", "0a429ac1", 46, "156231001", "7.61", "store"),
    ("2020-02-06", "77878db8", 48, "156231001", "5.07", "store"),
    ("2020-02-13", "14804b83", 33, "156231002", "2.69", "store"),
    ("2020-02-20", "953e9f33", 41, "156231002", "6.08", "store"),
    ("2020-02-22", "2fe633f9", 64, "156231001", "3.76", "store"),
    ("2020-02-28", "46497844", 30, "156231001", "5.64", "store"),
    ("2020-03-07", "a150cbf8", 22, "156231001", "5.64", "store"),
    ("2020-03-14", "8418fdc0", 18, "156231001", "5.64", "store"),
    ("2020-03-20", "9e672020", 19, "111565001", "8.46", "online market"),
]

FACT_SCHEMA = (
    "sales_year int, sales_month int, sales_date date, customer_reference string, "
    "article_reference string, product_reference string, price decimal(11,2), "
    "sales_channel_name string"
)


@pytest.fixture(scope="module")
def fact(spark):
    rows = []
    for day, customer, _age, article, price, channel in SALES:
        date = dt.date.fromisoformat(day)
        rows.append((date.year, date.month, date, customer, article, article[:6], D(price), channel))
    return spark.createDataFrame(rows, FACT_SCHEMA)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(
        [(customer, age) for _d, customer, age, *_ in SALES], "customer_reference string, age int"
    )


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [
            ("111565", "Socks", "Ankle socks", "Womens Basics"),
            ("153115", "Bra", "Padded bra", "Womens Lingerie"),
            ("156231", "Hoodie", "Cotton hoodie", "Womens Casual"),
        ],
        "product_reference string, product_name string, product_description string, section_name string",
    )


@pytest.fixture(scope="module")
def articles(spark):
    return spark.createDataFrame(
        [
            ("111565001", "111565", "Black", "Dark"),
            ("153115020", "153115", "White", "Light"),
            ("153115021", "153115", "Grey", "Medium"),
            ("156231001", "156231", "Black", "Dark"),
            ("156231002", "156231", "Beige", "Medium Dusty"),
            ("108775044", "108775", "Red", "Bright"),
        ],
        "article_reference string, product_reference string, colour_group_name string, "
        "perceived_colour_value_name string",
    )


def as_tuples(df, *columns):
    return sorted(tuple(row[c] for c in columns) for row in df.collect())


MONTHLY_EXPECTED = [
    (1, "online market", "111565", D("5.03"), 1),
    (1, "store", "153115", D("10.15"), 1),
    (1, "store", "156231", D("17.45"), 3),
    (2, "store", "156231", D("30.85"), 6),
    (3, "online market", "111565", D("8.46"), 1),
    (3, "store", "156231", D("11.28"), 2),
]


def test_monthly_sales(fact, products):
    monthly = reports.monthly_sales_by_channel(fact, products)
    assert as_tuples(monthly, "sales_month", "sales_channel_name", "product_reference",
                     "sales_volume", "sales_total") == MONTHLY_EXPECTED


def test_dense_rank_keeps_ranks_consecutive(spark):
    monthly = spark.createDataFrame(
        [
            (2020, 1, "store", "p1", D("20.30")), (2020, 1, "store", "p2", D("20.30")),
            (2020, 1, "store", "p3", D("5.03")), (2020, 1, "online market", "p4", D("1.00")),
            (2020, 2, "store", "p5", D("3.00")), (2020, 3, "store", "p6", D("4.00")),
        ],
        "sales_year int, sales_month int, sales_channel_name string, product_reference string, "
        "sales_volume decimal(21,2)",
    )
    dense = as_tuples(reports.ranked_products(monthly), "product_reference", "ranking")
    gaps = as_tuples(reports.ranked_products(monthly, "rank"), "product_reference", "ranking")
    numbered = as_tuples(reports.ranked_products(monthly, "row_number"), "product_reference", "ranking")
    assert dense == [("p1", 1), ("p2", 1), ("p3", 2), ("p4", 1), ("p5", 1), ("p6", 1)]
    assert gaps == [("p1", 1), ("p2", 1), ("p3", 3), ("p4", 1), ("p5", 1), ("p6", 1)]
    assert numbered == [("p1", 1), ("p2", 2), ("p3", 3), ("p4", 1), ("p5", 1), ("p6", 1)]
    diff = quality.table_diff(reports.ranked_products(monthly), reports.ranked_products(monthly, "rank"))
    assert diff.count() == 2


def test_best_sellers_top_one_keeps_ties(fact, products):
    ranked = reports.ranked_products(reports.monthly_sales_by_channel(fact, products))
    best = reports.best_selling_by_channel(ranked, top_n=1)
    assert "product_description" not in best.columns
    expected = [r for r in MONTHLY_EXPECTED if r[2] != "153115"]
    assert as_tuples(best, "sales_month", "sales_channel_name", "product_reference",
                     "sales_volume", "sales_total") == expected


def test_age_segmentation(fact, products, customers):
    ranked = reports.ranked_products(reports.monthly_sales_by_channel(fact, products))
    top_one = ranked.where("ranking <= 1")
    result = reports.age_segmentation(top_one, fact, customers, top_n=5, interval_size=10)
    assert as_tuples(result, "sales_month", "segment", "segment_sales_volume", "sales_percentage") == [
        (1, "[30-40)", D("8.46"), D("37.63")),
        (1, "[40-50)", D("3.36"), D("14.95")),
        (1, "[50-60)", D("10.66"), D("47.42")),
        (2, "[30-40)", D("8.33"), D("27.00")),
        (2, "[40-50)", D("18.76"), D("60.81")),
        (2, "[60-70)", D("3.76"), D("12.19")),
        (3, "[10-20)", D("14.10"), D("71.43")),
        (3, "[20-30)", D("5.64"), D("28.57")),
    ]


def test_age_segmentation_counts_each_sale_once_and_unknown_ages(spark):
    # One product is top in both channels; one buyer has no age, one is not a customer.
    fact = spark.createDataFrame(
        [
            (2020, 5, dt.date(2020, 5, 1), "c1", "a1", "p1", D("10.00"), "store"),
            (2020, 5, dt.date(2020, 5, 2), "c2", "a1", "p1", D("30.00"), "online market"),
            (2020, 5, dt.date(2020, 5, 3), "c3", "a1", "p1", D("60.00"), "store"),
        ],
        FACT_SCHEMA,
    )
    ranked = spark.createDataFrame(
        [(2020, 5, "store", "p1", 1), (2020, 5, "online market", "p1", 1)],
        "sales_year int, sales_month int, sales_channel_name string, product_reference string, ranking int",
    )
    people = spark.createDataFrame([("c1", 25), ("c2", None)], "customer_reference string, age int")
    result = reports.age_segmentation(ranked, fact, people)
    assert as_tuples(result, "segment", "segment_sales_volume", "sales_percentage") == [
        ("[-10-0)", D("90.00"), D("90.00")),
        ("[20-30)", D("10.00"), D("10.00")),
    ]


def test_age_segmentation_counts_repeated_customer_rows_in_bands_only(spark):
    # c1 is listed three times with two ages; the month total counts each sale once.
    fact = spark.createDataFrame(
        [
            (2020, 5, dt.date(2020, 5, 1), "c1", "a1", "p1", D("10.00"), "store"),
            (2020, 5, dt.date(2020, 5, 2), "c2", "a1", "p1", D("30.00"), "store"),
            (2020, 5, dt.date(2020, 5, 3), "c3", "a1", "p1", D("60.00"), "store"),
        ],
        FACT_SCHEMA,
    )
    ranked = spark.createDataFrame(
        [(2020, 5, "store", "p1", 1)],
        "sales_year int, sales_month int, sales_channel_name string, product_reference string, ranking int",
    )
    people = spark.createDataFrame(
        [("c1", 25), ("c1", 47), ("c1", 25), ("c2", None)], "customer_reference string, age int"
    )
    result = reports.age_segmentation(ranked, fact, people)
    assert as_tuples(result, "segment", "segment_sales_volume", "sales_percentage") == [
        ("[-10-0)", D("90.00"), D("90.00")),
        ("[20-30)", D("20.00"), D("20.00")),
        ("[40-50)", D("10.00"), D("10.00")),
    ]


def test_low_sales_articles(fact, articles, products):
    result = reports.low_sales_articles(
        fact, articles, products, reference_date="2020-03-31", months_period=2,
        min_sales_percentage=30,
    )
    assert as_tuples(result, "article_reference", "colour", "perceived_colour", "article_sales_volume",
                     "sales_volume_by_product", "article_sales_percentage") == [
        ("156231002", "Beige", "Medium Dusty", D("8.77"), D("42.13"), D("20.82")),
    ]


def _fact_rows(spark, rows):
    return spark.createDataFrame(
        [(d.year, d.month, d, "c", a, a[:2], D(p), "store") for d, a, p in rows], FACT_SCHEMA
    )


def _dims(spark, articles):
    arts = spark.createDataFrame(
        [(a, a[:2], "Colour", "Shade") for a in articles],
        "article_reference string, product_reference string, colour_group_name string, "
        "perceived_colour_value_name string",
    )
    prods = spark.createDataFrame(
        sorted({(a[:2], "Name", "Text", "Section") for a in articles}),
        "product_reference string, product_name string, product_description string, section_name string",
    )
    return arts, prods


def test_low_sales_period_includes_both_ends(spark):
    sales = _fact_rows(spark, [
        (dt.date(2020, 1, 30), "p1a", "1.00"), (dt.date(2020, 1, 31), "p1a", "2.00"),
        (dt.date(2020, 3, 31), "p1b", "40.00"), (dt.date(2020, 4, 1), "p1b", "100.00"),
    ])
    arts, prods = _dims(spark, ["p1a", "p1b"])
    result = reports.low_sales_articles(sales, arts, prods, "2020-03-31", 2, 10)
    assert as_tuples(result, "article_reference", "article_sales_volume", "sales_volume_by_product") == [
        ("p1a", D("2.00"), D("42.00")),
    ]


def test_low_sales_rounds_before_comparing(spark):
    # 9.9949% rounds to 9.99 and is reported; 9.995% rounds to 10.00 and is not.
    sales = _fact_rows(spark, [
        (dt.date(2020, 3, 1), "p1a", "999.49"), (dt.date(2020, 3, 1), "p1b", "9000.51"),
        (dt.date(2020, 3, 1), "p2a", "999.50"), (dt.date(2020, 3, 1), "p2b", "9000.50"),
    ])
    arts, prods = _dims(spark, ["p1a", "p1b", "p2a", "p2b"])
    result = reports.low_sales_articles(sales, arts, prods, "2020-03-31", 2, 10)
    assert as_tuples(result, "article_reference", "article_sales_percentage") == [("p1a", D("9.99"))]


def test_low_sales_zero_product_total_gives_no_row(spark):
    sales = _fact_rows(spark, [(dt.date(2020, 3, 1), "p1a", "0.00"), (dt.date(2020, 3, 1), "p1b", "0.00")])
    arts, prods = _dims(spark, ["p1a", "p1b"])
    assert reports.low_sales_articles(sales, arts, prods, "2020-03-31", 2, 10).count() == 0


def _stage_sales(spark, rows):
    return spark.createDataFrame(rows, "t_dat date, customer_id string, article_id string, "
                                       "price decimal(11,2), sales_channel_id int")


def _catalogue(spark, pairs):
    cols = ["article_id", "product_code", "prod_name", "detail_desc", "product_type_no",
            "product_type_name", "product_group_name", "department_no", "department_name",
            "section_no", "section_name", "garment_group_no", "garment_group_name"]
    rows = [(a, p, f"name {a}", f"desc {a}", 1, "t", "g", 1, "d", 1, "s", 1, "gg") for a, p in pairs]
    return spark.createDataFrame(rows, cols)


def test_last_sold_article_ties_and_fallbacks(spark):
    catalogue = _catalogue(spark, [
        ("0000001001", "0000001"), ("0000001002", "0000001"),
        ("0000002001", "0000002"), ("0000002002", "0000002"),
        ("0000003001", "0000003"), ("0000003002", "0000003"),
        ("0000004001", "0000004"), ("0000004002", "0000004"),
    ])
    day = dt.date(2020, 5, 1)
    sales = _stage_sales(spark, [
        # Product 1: both articles sell on the last day; the smaller id wins.
        (day, "c", "0000001002", D("1"), 1), (day, "c", "0000001001", D("1"), 1),
        (dt.date(2020, 4, 1), "c", "0000001002", D("1"), 1),
        # Product 3: an undated sale makes its article the latest sold.
        (None, "c", "0000003001", D("1"), 1), (day, "c", "0000003002", D("1"), 1),
        # Product 4: the later sale wins over the smaller id.
        (dt.date(2020, 1, 1), "c", "0000004001", D("1"), 1), (day, "c", "0000004002", D("1"), 2),
    ])
    last = dict(business.last_sold_article(catalogue, sales).select("product_code", "article_id").collect())
    assert last == {"0000001": "0000001001", "0000003": "0000003001", "0000004": "0000004002"}
    never = business.products_without_sales(catalogue, business.last_sold_article(catalogue, sales))
    assert never.collect()[0].asDict() == {"product_code": "0000002", "article_id": "0000002002"}
    names = dict(business.bss_products(catalogue, sales).select("product_reference", "product_name").collect())
    assert names == {
        "0000001": "name 0000001001", "0000002": "name 0000002002",
        "0000003": "name 0000003001", "0000004": "name 0000004002",
    }
    from_month_sums = business.products_from_article_dates(
        catalogue, business.last_sales_of_article_months(reports.sales_by_article_month(sales))
    )
    assert dict(from_month_sums.select("product_reference", "product_name").collect()) == names


def test_stage_sales_drops_unknown_and_keeps_repeats(spark):
    raw = spark.createDataFrame(
        [
            ("2020-01-01", "abc", "0000001001", "12.9950", "1"),
            ("2020-01-01", "abc", "0000001001", "12.9950", "1"),
            ("2020-01-01", "unknown", "0000001001", "1", "1"),
            ("2020-01-01", None, "0000001001", "1", "2"),
            ("2020-01-01", "Unknown", "0000001001", "12", None),
        ],
        "t_dat string, customer_id string, article_id string, price string, sales_channel_id string",
    )
    kept = stage.stg_sales(raw).collect()
    assert [(r["customer_id"], r["price"], r["sales_channel_id"]) for r in kept] == [
        ("abc", D("13.00"), 1), ("abc", D("13.00"), 1), ("Unknown", D("12.00"), None),
    ]
    assert stage.stg_sales(raw, drop_unknown=False).count() == 5


def test_fact_drops_unmatched_articles_and_channels(spark):
    sales = _stage_sales(spark, [
        (dt.date(2020, 1, 1), "c", "0000001001", D("1"), 1),
        (dt.date(2020, 1, 1), "c", "000001001", D("1"), 1),
        (dt.date(2020, 1, 1), "c", "0000001001", D("1"), 3),
        (dt.date(2020, 1, 1), "c", "0000001001", D("1"), None),
    ])
    arts = spark.createDataFrame([("0000001001", "0000001")] * 2, "article_reference string, product_reference string")
    channels = spark.createDataFrame([(1, "store"), (2, "online market")], "sales_channel_id int, sales_channel_name string")
    assert business.bss_sales(sales, arts, channels).count() == 2


def test_strip_and_whole_numbers(spark):
    df = spark.createDataFrame([(" a\tb\r\n ", "25.0"), (" x ", "-2.5"), (None, None)], "t string, n string")
    rows = df.select(strip("t").alias("t"), to_whole_number("n").alias("n")).collect()
    assert [(r["t"], r["n"]) for r in rows] == [("ab", 25), (" x", -3), (None, None)]
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "n string").select(to_whole_number("n")).collect()


def test_customer_flag_and_age(spark):
    raw = spark.createDataFrame(
        [("c1", None, "1.0", "ACTIVE", "NONE", "34.0", "p"), ("c2", "1.0", "0.4", None, None, None, "p"),
         ("c3", None, None, "LEFT CLUB", "Monthly", "99", "p")],
        "customer_id string, FN string, Active string, club_member_status string, "
        "fashion_news_frequency string, age string, postal_code string",
    )
    staged = stage.stg_customers(raw)
    assert "FN" not in staged.columns
    assert [(r["active"], r["age"]) for r in staged.collect()] == [(True, 34), (False, None), (None, 99)]
    conformed = business.bss_customers(staged)
    assert [r["active"] for r in conformed.collect()] == [True, False, False]


def test_diff_ignores_repeats_and_matches_nulls(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (None,)], "x int")
    assert quality.table_diff(a, b).count() == 0
