from pyspark.sql.functions import lit

from rare_events.llm.examples import SampleLimits, sample_examples
from tests.llm import corpus


def test_skewed_id_yields_one_example_and_is_limited_before_shuffle(spark, capsys):
    rows = [(i, f"text {i}") for i in range(20)]
    rows += [(7, f"version {i % 50}") for i in range(600)] + [(7, ""), (7, None)]
    labels_df = spark.range(20).select(
        "id", lit(True).alias("label"), lit(0).alias("stratum")
    )
    limits = SampleLimits(texts=20, characters=200, strata=1)
    sample_df = sample_examples(
        corpus.make_documents_df(spark, rows), labels_df, limits, "doc_id", "text"
    )
    assert sorted(row.text for row in sample_df.collect()) == sorted(
        text for _, text in rows[:20]
    )
    sample_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
