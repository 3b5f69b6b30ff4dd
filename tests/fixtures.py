"""A small star schema built in the tests, covering NULL keys, NULL days, repeats,
unknown keys and rounding ties."""

from decimal import Decimal as D

PROMOTION_DDL = "promotion_id BIGINT, cost DECIMAL(10,4), promotion_name STRING, last_update_date TIMESTAMP_NTZ"
STORE_DDL = "store_id BIGINT, region_id BIGINT"
CALENDAR_DDL = "time_id BIGINT, the_date DATE, the_day STRING, the_month STRING, the_year INT"
FACT_1997_DDL = (
    "product_id BIGINT, time_id BIGINT, customer_id BIGINT, promotion_id BIGINT, store_id BIGINT, "
    "store_sales DECIMAL(10,4), store_cost DECIMAL(10,4), unit_sales DECIMAL(10,4), last_update_date TIMESTAMP_NTZ"
)
# The 1998 table stores its columns in another order and its amounts as text.
FACT_1998_DDL = (
    "store_id BIGINT, product_id BIGINT, customer_id BIGINT, time_id BIGINT, promotion_id BIGINT, "
    "unit_sales DECIMAL(10,4), store_cost DECIMAL(10,4), store_sales STRING, last_update_date TIMESTAMP_NTZ"
)


def star(spark):
    import datetime as dt

    promotion = spark.createDataFrame(
        [(0, D(0), "No Promotion", None), (1, D(100), "A", None), (2, D("200.5"), "B", None),
         (3, None, "C", None), (4, D(50), "D", None), (5, D(10), "E", None)],
        PROMOTION_DDL,
    )
    store = spark.createDataFrame([(10, 1), (11, 1), (20, 2), (30, 3)], STORE_DDL)
    day = dt.date(1997, 1, 1)
    calendar = spark.createDataFrame(
        [(1, day, "Friday", "January", 1997), (2, day, "Saturday", "January", 1997),
         (3, day, "Sunday", "January", 1997), (4, day, "Monday", "February", 1997),
         (5, day, None, "January", 1997), (6, day, "Monday", "January", 1998)],
        CALENDAR_DDL,
    )
    # (time_id, promotion_id, store_id, store_sales)
    rows_1997 = [
        (1, 1, 10, "10.25"), (1, 1, 10, "10.25"), (2, 1, 11, "4.25"), (3, 1, 10, "5.25"),
        (1, 2, 10, "31"), (1, 3, 20, "6"), (2, 3, 20, "7"), (2, 1, 20, "9"), (1, 4, 30, "8"),
        (1, 0, 10, "999"), (1, None, 10, "999"), (1, 99, 10, "999"), (1, 1, 99, "999"),
        (99, 1, 10, "999"), (5, 1, 10, "999"),
    ]
    rows_1998 = [(4, 4, 30, "8"), (6, 2, 30, "12")]
    f97 = spark.createDataFrame(
        [(7, t, 1, p, s, D(v), D(0), D(1), None) for t, p, s, v in rows_1997], FACT_1997_DDL
    )
    f98 = spark.createDataFrame([(s, 7, 1, t, p, D(1), D(0), v, None) for t, p, s, v in rows_1998], FACT_1998_DDL)
    return promotion, calendar, store, f97, f98


def rows(df, *columns):
    """Result rows as tuples, decimals normalised, sorted with NULLs first."""
    out = []
    for r in df.select(*columns).collect() if columns else df.collect():
        out.append(tuple(v.normalize() if isinstance(v, D) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
