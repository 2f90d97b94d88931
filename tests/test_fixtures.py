"""Golden results, worked out by hand, on small sample tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from reportkit.plans import fulfilment, reconciliation

# Every row below is made-up sample data (invented customers, offers and sales).

# Sample report history: event_dt, business, service_type, disposition, offer, id.
REPORT_HIST = [
    ("2024-07-20", "retail", "renewal", "accepted", "offer", 221792230),
    ("2024-07-20", "media", "recommended plan", "accepted", "offer", 18338485),
    ("2024-07-20", "software", "add new service", "declined", "offer", 216970340),
    ("2024-07-20", "media", "renewal", "accepted", "offer", 204413605),
    ("2024-07-20", "hardware", "renewal", "accepted", "action", 221792230),
    ("2024-07-21", "hardware", "renewal", "accepted", "offer", 224565620),
    ("2024-07-21", "hardware", "recommended plan", "accepted", "offer", 221247767),
    ("2024-07-21", "media", "renewal", "accepted", "offer", 16334019),
    ("2024-07-21", "retail", "recommended plan", "generated", "action", 221792230),
    ("2024-07-21", "retail", "add new service", "generated", "offer", 221792230),
]

# Sample account activity: activity_dt, activity, account_id, customer_id.
ACTIVITY = [
    ("2024-07-19", "CANC", 32006835, 221792230), ("2024-07-19", "OP", 32047821, 18338485),
    ("2024-07-19", "NSO", 34070419, 216970340), ("2024-07-20", "NSI", 34275022, 204413605),
    ("2024-07-20", "CHO", 35657325, 221792230), ("2024-07-21", "OP", 39429052, 224565620),
    ("2024-07-21", "AMSDS", 39429052, 224565620), ("2024-07-21", "CL", 39429052, 224565620),
    ("2024-07-23", "CL", 32006835, 221792230), ("2024-07-23", "OP", 32047821, 18338485),
    ("2024-07-23", "CL", 39429052, 224565620), ("2024-07-23", "AMSDS", 39429053, 221247767),
    ("2024-07-23", "CANC", 39429054, 16334019),
]

# Sample model scores: score, id.
SCORES = [
    ("0.98", 221792230), ("0.9", 18338485), ("0.08", 216970340), ("0.72", 204413605),
    ("0.8", 203963669), ("0.66", 227055436), ("0.02", 226209103), ("0.52", 223030376),
    ("0.1", 19480457), ("0.48", 214695185), ("0.87", 226239983), ("0.27", 219038646),
    ("0.5", 228256675), ("0.37", 224565620), ("0.01", 217224348), ("0.4", 221247767),
    ("0.15", 16334019), ("0.23", 221763907), ("0.67", 226187966),
]

# Sample sales: activity_date, customer_id, customer_zip, product_category, product_code,
# product_quantity, product_price, product_discount, product_price_net.
SALES = [
    ("17JAN2024:00:00:00", 1024, 7234, "ELECTRONICS", 1, 1, 200, 10, 190),
    ("17JAN2024:00:00:00", 1030, 7218, "HARDWARE", 8, 1, 100, 0, 100),
    ("17JAN2024:00:00:00", 1021, 9735, "SOFTWARE", 23, 3, 10, 5, 15),
    ("18JAN2024:00:00:00", 1024, 7234, "CLOTHING", 11, 1, 1000, 250, 750),
    ("18JAN2024:00:00:00", 1028, 7652, "FURNITURE", 56, 1, 450, 40, 410),
    ("18JAN2024:00:00:00", 1077, 7452, "SPECIALTY GOODS", 86, 1, 130, 13, 117),
    ("18JAN2024:00:00:00", 1123, 7302, "FURNITURE", 56, 10, 400, 80, 320),
    ("19JAN2024:00:00:00", 1021, 9735, "CLOTHING", 11, 1, 200, 10, 190),
    ("19JAN2024:00:00:00", 1024, 7234, "CLOTHING", 11, 23, 300, 45, 255),
    ("20JAN2024:00:00:00", 1030, 7218, "ELECTRONICS", 1, 10, 200, 20, 180),
]

# Sample closings: customer_id, customer_location, product_category, product_price_plan,
# product_offer, product_code, product_quantity, product_price, product_discount,
# product_price_net, activity_date, closing_code.
CLOSINGS = [
    (1024, 7234, "ELECTRONICS", "973501132", 515287548, 1, 10, 200, 10, 1900,
     "24-17-01:12:00:00", "C"),
    (1030, 7218, "HARDWARE", "DEFAULT", None, 1, 1, 200, 10, 190, "24-20-01:12:00:00", "C"),
    (1021, 7234, "SOFTWARE", "DEFAULT", 515280000, 23, 5, 10, 5, 25, "24-17-01:12:00:00", "A"),
    (1028, 7234, "FURNITURE", "973501000", 785287548, 56, 1, 450, 40, 410,
     "24-18-01:12:00:00", "A"),
    (1077, 7234, "SPECIALTY GOODS", "SPECIAL", None, 86, 10, 130, 13, 1170,
     "24-19-01:12:00:00", "AB"),
    (1123, 7234, "FURNITURE", "973501000", 785287548, 56, 1, 450, 40, 410,
     "24-18-01:12:00:00", "C"),
]


def _report_inputs(spark):
    h = spark.createDataFrame(REPORT_HIST, "event_dt string, business string, service_type "
                                           "string, disposition string, offer string, id bigint")
    a = spark.createDataFrame(ACTIVITY, "activity_dt string, activity string, account_id bigint, "
                                        "customer_id bigint")
    s = spark.createDataFrame([(Decimal(x), i) for x, i in SCORES], "score decimal(3,2), id bigint")
    return h, a, s


def test_high_water_mark(spark):
    h, _, _ = _report_inputs(spark)
    row = fulfilment.report_high_water_mark(h).first()
    assert row.mark == dt.date(2024, 7, 21) and row.rows_at_mark == 5


def test_fulfilment_report_golden(spark):
    h, a, s = _report_inputs(spark)
    want = Counter([(224565620, Decimal("0.37"), "FALSE_HIT"),
                    (224565620, Decimal("0.37"), "FALSE_HIT"),
                    (221247767, Decimal("0.40"), "TRUE_MISS"),
                    (16334019, Decimal("0.15"), "TRUE_MISS")])
    got = Counter(tuple(r) for r in fulfilment.fulfilment_report(h, a, s).collect())
    assert got == want
    full = Counter(tuple(r) for r in
                   fulfilment.fulfilment_report(h, a, s, include_unidentified=True).collect())
    assert full == want + Counter([(221792230, Decimal("-1.00"), "UNDEFINED_HIT"),
                                   (18338485, Decimal("-1.00"), "UNDEFINED_HIT")])


def test_empty_history_gives_no_rows(spark):
    h, a, s = _report_inputs(spark)
    assert fulfilment.fulfilment_report(h.limit(0), a, s, include_unidentified=True).count() == 0


def test_reconciliation_golden(spark):
    sales = spark.createDataFrame(SALES, "activity_date string, customer_id bigint, customer_zip "
                                         "int, product_category string, product_code int, "
                                         "product_quantity int, product_price int, "
                                         "product_discount int, product_price_net int")
    closings = spark.createDataFrame(
        CLOSINGS, "customer_id bigint, customer_location int, product_category string, "
                  "product_price_plan string, product_offer bigint, product_code int, "
                  "product_quantity int, product_price int, product_discount int, "
                  "product_price_net int, activity_date string, closing_code string")
    rows = reconciliation.reconcile_daily(sales, closings).collect()
    assert len(rows) == 10 and len(rows[0]) == 13
    per_day = Counter((r.activity_date[:5], r.item) for r in rows)
    assert per_day == Counter({("17JAN", 0): 3, ("18JAN", 1): 4, ("19JAN", 2): 2,
                               ("20JAN", 3): 1})
    matched = {(r.activity_date[:5], r.customer_id, r.product_price_plan, r.product_offer,
                r.closing_code) for r in rows if r.closing_code is not None}
    assert matched == {("17JAN", 1024, "973501132", 515287548, "C"),
                       ("20JAN", 1030, "DEFAULT", None, "C")}


def test_report_options(spark):
    h, a, s = _report_inputs(spark)
    once = Counter(tuple(r) for r in fulfilment.fulfilment_report(h, a, s, dedupe_activity=True)
                   .collect())
    assert once[(224565620, Decimal("0.37"), "FALSE_HIT")] == 1
    strict_after = fulfilment.fulfilment_report(h, a, s, inclusive=False).count()
    assert strict_after == 0
    kept = fulfilment.score_offers(h, s.where("id <> 16334019"), keep_unscored=True)
    assert kept.where("ptb_score IS NULL").count() == 1
    assert fulfilment.score_offers(h, s.where("id <> 16334019")).count() == kept.count() - 1


def test_strict_parse_fails_loudly(spark):
    import pytest
    from pyspark.errors import PySparkException

    from reportkit.functions import dates
    df = spark.createDataFrame([("30FEB2024:00:00:00",)], "s string")
    assert df.select(dates.parse_timestamp("s", dates.SALE_TIME_LAYOUT)).first()[0] is None
    with pytest.raises(PySparkException):
        df.select(dates.parse_timestamp("s", dates.SALE_TIME_LAYOUT, strict=True)).collect()
