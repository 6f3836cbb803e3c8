"""Direct relational statements of the models, in DuckDB SQL.

Each constant states one model the plain way, with the windows, correlated
filters and row-level joins that the Spark models replace by cheaper plan
shapes. The test suite runs them with DuckDB over the raw tables, registered
as views under their own names, and compares the results with the Spark
models. Computed outputs are cast to the Spark models' types.
"""

from __future__ import annotations


def _strip(column: str) -> str:
    return f"trim(regexp_replace({column}, '[\\n\\r\\t]+', '', 'g'), ' ')"


def _whole(column: str) -> str:
    return f"CAST(CAST({column} AS DECIMAL(38,0)) AS INTEGER)"


STAGE_CTES = f"""
stg_articles AS (
    SELECT
        article_id, product_code,
        {_strip('prod_name')} AS prod_name,
        {_strip('detail_desc')} AS detail_desc,
        {_whole('product_type_no')} AS product_type_no,
        {_strip('product_type_name')} AS product_type_name,
        {_strip('product_group_name')} AS product_group_name,
        {_whole('graphical_appearance_no')} AS graphical_appearance_no,
        {_strip('graphical_appearance_name')} AS graphical_appearance_name,
        colour_group_code,
        {_strip('colour_group_name')} AS colour_group_name,
        perceived_colour_value_id,
        {_strip('perceived_colour_value_name')} AS perceived_colour_value_name,
        perceived_colour_master_id,
        {_strip('perceived_colour_master_name')} AS perceived_colour_master_name,
        {_whole('department_no')} AS department_no,
        {_strip('department_name')} AS department_name,
        index_code,
        {_strip('index_name')} AS index_name,
        {_whole('index_group_no')} AS index_group_no,
        {_strip('index_group_name')} AS index_group_name,
        {_whole('section_no')} AS section_no,
        {_strip('section_name')} AS section_name,
        {_whole('garment_group_no')} AS garment_group_no,
        {_strip('garment_group_name')} AS garment_group_name
    FROM raw_articles
),
stg_customers AS (
    SELECT
        customer_id,
        CAST("Active" AS DECIMAL(38,0)) > 0 AS active,
        club_member_status, fashion_news_frequency,
        {_whole('age')} AS age,
        postal_code
    FROM raw_customers
),
stg_sales_channels AS (
    SELECT {_whole('sales_channel_id')} AS sales_channel_id, {_strip('description')} AS description
    FROM raw_sales_channels
),
stg_sales_all AS (
    SELECT
        CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
        CAST(price AS DECIMAL(11,2)) AS price,
        {_whole('sales_channel_id')} AS sales_channel_id
    FROM raw_sales
),
stg_sales AS (
    SELECT * FROM stg_sales_all WHERE customer_id <> 'unknown'
)
"""

BUSINESS_CTES = STAGE_CTES + """,
bss_articles AS (
    SELECT
        article_id AS article_reference, product_code AS product_reference,
        colour_group_code, colour_group_name, perceived_colour_value_id,
        perceived_colour_value_name, perceived_colour_master_id, perceived_colour_master_name
    FROM stg_articles
),
bss_customers AS (
    SELECT
        customer_id AS customer_reference, coalesce(active, false) AS active,
        club_member_status, fashion_news_frequency, age, postal_code
    FROM stg_customers
),
bss_sales_channels AS (
    SELECT sales_channel_id, description AS sales_channel_name FROM stg_sales_channels
),
sale_days AS (
    SELECT article_id, bool_or(t_dat IS NULL) AS undated, max(t_dat) AS latest
    FROM stg_sales GROUP BY article_id
),
-- The article that stands for its product is first in this order: undated sales,
-- then the latest sale (smallest article id on a tie), then unsold articles from the largest id down.
ordered_catalogue AS (
    SELECT a.*, d.article_id IS NOT NULL AS sold,
        rank() OVER (PARTITION BY a.product_code ORDER BY
            CASE WHEN d.undated THEN 0 WHEN NOT d.undated THEN 1 ELSE 2 END,
            CASE WHEN NOT d.undated THEN d.latest END DESC,
            d.article_id,
            a.article_id DESC) AS place
    FROM stg_articles a LEFT JOIN sale_days d USING (article_id)
),
bss_products AS (
    SELECT
        product_code AS product_reference, prod_name AS product_name,
        detail_desc AS product_description, product_type_name, product_type_no,
        product_group_name, department_no, department_name, section_no, section_name,
        garment_group_no, garment_group_name
    FROM ordered_catalogue WHERE place = 1
),
bss_sales AS (
    SELECT
        CAST(year(sa.t_dat) AS INTEGER) AS sales_year,
        CAST(month(sa.t_dat) AS INTEGER) AS sales_month,
        sa.t_dat AS sales_date,
        sa.customer_id AS customer_reference,
        art.article_reference,
        art.product_reference,
        sa.price,
        sa.sales_channel_id,
        ch.sales_channel_name
    FROM stg_sales sa
    JOIN bss_articles art ON art.article_reference = sa.article_id
    JOIN bss_sales_channels ch ON ch.sales_channel_id = sa.sales_channel_id
)
"""

REPORT_CTES = BUSINESS_CTES + """,
monthly_sales_by_channel AS (
    SELECT
        sa.sales_year, sa.sales_month, sa.sales_channel_name, sa.product_reference,
        p.product_name, p.product_description, sa.sales_volume, sa.sales_total
    FROM (
        SELECT
            sales_year, sales_month, sales_channel_name, product_reference,
            CAST(sum(price) AS DECIMAL(21,2)) AS sales_volume,
            CAST(count(*) AS BIGINT) AS sales_total
        FROM bss_sales
        GROUP BY 1, 2, 3, 4
    ) sa
    JOIN bss_products p ON p.product_reference = sa.product_reference
),
ranked_products AS (
    SELECT *, CAST(dense_rank() OVER (
        PARTITION BY sales_year, sales_month, sales_channel_name
        ORDER BY sales_volume DESC NULLS FIRST
    ) AS INTEGER) AS ranking
    FROM monthly_sales_by_channel
),
ranked_products_rank AS (
    SELECT *, CAST(rank() OVER (
        PARTITION BY sales_year, sales_month, sales_channel_name
        ORDER BY sales_volume DESC NULLS FIRST
    ) AS INTEGER) AS ranking
    FROM monthly_sales_by_channel
)
"""

BEST_SELLING_COLUMNS = (
    "sales_year, sales_month, sales_channel_name, product_reference, product_name, "
    "sales_volume, sales_total, ranking"
)


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


STG_ARTICLES_SQL = _with(STAGE_CTES, "SELECT * FROM stg_articles")
STG_CUSTOMERS_SQL = _with(STAGE_CTES, "SELECT * FROM stg_customers")
STG_SALES_CHANNELS_SQL = _with(STAGE_CTES, "SELECT * FROM stg_sales_channels")
STG_SALES_SQL = _with(STAGE_CTES, "SELECT * FROM stg_sales")
STG_SALES_KEEP_UNKNOWN_SQL = _with(STAGE_CTES, "SELECT * FROM stg_sales_all")

BSS_ARTICLES_SQL = _with(BUSINESS_CTES, "SELECT * FROM bss_articles")
BSS_CUSTOMERS_SQL = _with(BUSINESS_CTES, "SELECT * FROM bss_customers")
BSS_SALES_CHANNELS_SQL = _with(BUSINESS_CTES, "SELECT * FROM bss_sales_channels")
BSS_SALES_SQL = _with(BUSINESS_CTES, "SELECT * FROM bss_sales")
LAST_SOLD_ARTICLE_SQL = _with(BUSINESS_CTES, "SELECT DISTINCT product_code, article_id FROM ordered_catalogue WHERE place = 1 AND sold")
PRODUCTS_WITHOUT_SALES_SQL = _with(BUSINESS_CTES, "SELECT DISTINCT product_code, article_id FROM ordered_catalogue WHERE place = 1 AND NOT sold")
BSS_PRODUCTS_SQL = _with(BUSINESS_CTES, "SELECT * FROM bss_products")

MONTHLY_SALES_BY_CHANNEL_SQL = _with(REPORT_CTES, "SELECT * FROM monthly_sales_by_channel")
RANKED_PRODUCTS_SQL = _with(REPORT_CTES, "SELECT * FROM ranked_products")
RANKED_PRODUCTS_RANK_SQL = _with(REPORT_CTES, "SELECT * FROM ranked_products_rank")
RANKED_PRODUCTS_ROW_NUMBER_SQL = _with(REPORT_CTES, """
SELECT *, CAST(row_number() OVER (
    PARTITION BY sales_year, sales_month, sales_channel_name
    ORDER BY sales_volume DESC NULLS FIRST, product_reference ASC
) AS INTEGER) AS ranking
FROM monthly_sales_by_channel""")
BEST_SELLING_BY_CHANNEL_SQL = _with(
    REPORT_CTES, f"SELECT {BEST_SELLING_COLUMNS} FROM ranked_products WHERE ranking <= 5"
)
BEST_SELLING_BY_CHANNEL_RANK_SQL = _with(
    REPORT_CTES, f"SELECT {BEST_SELLING_COLUMNS} FROM ranked_products_rank WHERE ranking <= 5"
)
SALES_TREND_BY_CHANNEL_SQL = _with(REPORT_CTES, """
SELECT
    sales_year, sales_month, sales_channel_name,
    CAST(sum(sales_volume) AS DECIMAL(31,2)) AS sales_volume,
    CAST(sum(sales_total) AS BIGINT) AS sales_total
FROM monthly_sales_by_channel
GROUP BY 1, 2, 3""")

# Data tests stated directly.
CHECK_NOT_NULL_SQL = _with(BUSINESS_CTES, "SELECT * FROM bss_customers WHERE age IS NULL")
CHECK_UNIQUE_SQL = _with(BUSINESS_CTES, """
SELECT article_reference AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM bss_articles WHERE article_reference IS NOT NULL
GROUP BY 1 HAVING count(*) > 1""")
CHECK_ACCEPTED_VALUES_SQL = _with(STAGE_CTES, """
SELECT sales_channel_id AS value_field, CAST(count(*) AS BIGINT) AS n_records
FROM stg_sales WHERE sales_channel_id NOT IN (1, 2)
GROUP BY 1""")
CHECK_RELATIONSHIPS_SQL = _with(BUSINESS_CTES, """
SELECT s.customer_reference AS from_field
FROM bss_sales s
WHERE s.customer_reference IS NOT NULL
  AND NOT EXISTS (SELECT NULL FROM bss_customers c WHERE c.customer_reference = s.customer_reference)""")
CHECK_MATCHES_REGEX_SQL = """
SELECT * FROM raw_sales
WHERE customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, '[0-9a-f]{64}')"""
CHECK_VALUES_BETWEEN_SQL = _with(
    BUSINESS_CTES, "SELECT * FROM bss_customers WHERE age IS NOT NULL AND NOT age BETWEEN 18 AND 80"
)
CHECK_SUM_BETWEEN_SQL = _with(STAGE_CTES, """
SELECT total FROM (SELECT CAST(sum(price) AS DECIMAL(21,2)) AS total FROM stg_sales)
WHERE NOT total BETWEEN 0 AND 1000""")
CHECK_TOP_RANKING_SQL = _with(
    REPORT_CTES, f"SELECT {BEST_SELLING_COLUMNS} FROM ranked_products WHERE ranking <= 7 AND ranking > 5"
)
TABLE_DIFF_SQL = _with(REPORT_CTES, f"""
(SELECT {BEST_SELLING_COLUMNS}, 'a_minus_b' AS which_diff FROM (
    SELECT {BEST_SELLING_COLUMNS} FROM ranked_products WHERE ranking <= 5
    EXCEPT
    SELECT {BEST_SELLING_COLUMNS} FROM ranked_products_rank WHERE ranking <= 5))
UNION ALL
(SELECT {BEST_SELLING_COLUMNS}, 'b_minus_a' AS which_diff FROM (
    SELECT {BEST_SELLING_COLUMNS} FROM ranked_products_rank WHERE ranking <= 5
    EXCEPT
    SELECT {BEST_SELLING_COLUMNS} FROM ranked_products WHERE ranking <= 5))""")
SALES_IN_DATE_RANGE_SQL = _with(
    BUSINESS_CTES,
    "SELECT * FROM bss_sales WHERE sales_date BETWEEN DATE '2019-12-01' AND DATE '2020-03-01'",
)
PREVIEW_ARTICLES_SQL = "SELECT * FROM raw_articles ORDER BY article_id LIMIT 50"
STG_CHANNEL_SEED_SQL = "SELECT sales_channel_id, description FROM raw_sales_channels"

# Sales without a fact row: each reason looks at the sales that the earlier ones left.
SALES_FACT_REJECTS_SQL = f"""
SELECT *, 'customer' AS reason FROM raw_sales WHERE customer_id IS NULL OR customer_id = 'unknown'
UNION ALL
SELECT *, 'article' FROM raw_sales
WHERE customer_id <> 'unknown' AND article_id NOT IN (SELECT article_id FROM raw_articles)
UNION ALL
SELECT *, 'channel' FROM raw_sales
WHERE customer_id <> 'unknown' AND article_id IN (SELECT article_id FROM raw_articles)
    AND coalesce({_whole('sales_channel_id')} NOT IN (SELECT {_whole('sales_channel_id')} FROM raw_sales_channels), true)
"""
MONTHLY_SALES_SINCE_SQL = _with(
    REPORT_CTES, "SELECT * FROM monthly_sales_by_channel WHERE make_date(sales_year, sales_month, 1) >= DATE '2020-07-01'"
)
