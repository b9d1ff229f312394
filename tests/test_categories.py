"""Field mapping and share comparisons on hand-built catalogs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paperfeed.operators import categories, enrichment

# Taxonomy rows: archive code and the main field it belongs to.
TAXONOMY = [
    ("cs", "Computer Science"), ("econ", "Economics"), ("eess", "Electrical Engineering and Systems Science"),
    ("math", "Mathematics"), ("q-alg", "Mathematics"), ("alg-geom", "Mathematics"), ("funct-an", "Mathematics"),
    ("dg-ga", "Mathematics"), ("astro-ph", "Physics"), ("cond-mat", "Physics"), ("gr-qc", "Physics"),
    ("hep-ex", "Physics"), ("hep-lat", "Physics"), ("hep-ph", "Physics"), ("hep-th", "Physics"),
    ("math-ph", "Physics"), ("nlin", "Physics"), ("nucl-ex", "Physics"), ("nucl-th", "Physics"),
    ("physics", "Physics"), ("quant-ph", "Physics"), ("chao-dyn", "Physics"), ("solv-int", "Physics"),
    ("patt-sol", "Physics"), ("adap-org", "Physics"), ("q-bio", "Quantitative Biology"),
    ("q-fin", "Quantitative Finance"), ("stat", "Statistics"),
]


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, "archive string, field string")


def test_mapping(spark, taxonomy):
    cases = [
        ("cs.LG stat.ML", "cs", "Computer Science"), ("STAT.ML cs.LG", "stat", "Statistics"),
        ("math-ph math.MP", "math-ph", "Physics"), ("cond-mat.str-el", "cond-mat", "Physics"),
        ("q-alg", "q-alg", "Mathematics"), ("econ.EM", "econ", "Economics"),
        ("eess.IV", "eess", "Electrical Engineering and Systems Science"), ("q-bio.NC", "q-bio", "Quantitative Biology"),
        ("q-fin.ST", "q-fin", "Quantitative Finance"), ("cmp-lg cs.CL", "cmp-lg", "Other"), (" cs.AI", "", "Other"),
        (None, None, "Other"),
    ]
    catalog = spark.createDataFrame([(str(i), c[0]) for i, c in enumerate(cases)], "arxiv_id string, category string")
    got = {r.arxiv_id: (r.archive, r.field) for r in categories.catalog_main_fields(catalog, taxonomy).collect()}
    assert [got[str(i)] for i in range(len(cases))] == [(c[1], c[2]) for c in cases]


def test_comparison_follows_the_left_side(spark, taxonomy):
    left = spark.createDataFrame([("cs.LG",), ("cs.CV",), ("cs.AI",), ("econ.EM",)], "category string")
    right = spark.createDataFrame([("cs.LG",), ("hep-th",), ("gr-qc",), ("math.CO",)], "category string")
    lf = categories.with_field(left, F.col("category"), taxonomy)
    rf = categories.with_field(right, F.col("category"), taxonomy)
    got = [tuple(r) for r in categories.compare_field_shares(lf, rf).orderBy("rank").collect()]
    assert got == [
        (1, "Computer Science", 3, 75.0, 25.0, -25.0, 4, 4),
        (2, "Economics", 1, 25.0, None, None, 4, 4),
    ]


def test_shares_sum_to_one_and_rank(spark, taxonomy):
    items = spark.createDataFrame([("cs.LG",), ("cs.CV",), ("hep-th",), ("x.Y",), (None,)], "category string")
    got = categories.field_shares(categories.with_field(items, F.col("category"), taxonomy)).orderBy("rank").collect()
    assert [(r["rank"], r.category, r.n) for r in got] == [(1, "Computer Science", 2), (2, "Other", 2), (3, "Physics", 1)]
    assert abs(sum(r.share for r in got) - 1.0) < 1e-12


def test_paper_categories_pick_smallest_listing(spark):
    ratings = spark.createDataFrame([(0, "2101.00001", 1, 1, None), (1, "2101.00002", 1, 1, None)],
                                    "seq long, arxiv_id string, user_id long, rating int, time string")
    implicit = spark.createDataFrame([(0, "2101.00002", 2, None), (1, "2101.00003", 2, None)],
                                     "seq long, arxiv_id string, user_id long, time string")
    catalog = spark.createDataFrame(
        [("2101.00001", "stat.ML cs.LG"), ("2101.00001", "cs.LG stat.ML"), ("2101.00002", None), ("2101.00002", " cs.AI")],
        "arxiv_id string, category string")
    got = {r.arxiv_id: (r.first_src, r.first_seq, r.category)
           for r in enrichment.paper_categories(ratings, implicit, catalog).collect()}
    assert got == {"2101.00001": (0, 0, "cs.LG"), "2101.00002": (0, 1, ""), "2101.00003": (1, 1, None)}
