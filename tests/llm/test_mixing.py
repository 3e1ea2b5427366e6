import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rare_events.llm import jobs, mixing
from rare_events.llm.hypergeometric import (
    allocate_shard_quotas,
    multivariate_hypergeometric,
)
from tests import support
from tests.llm import corpus

SMALL_SHARDS = mixing.MixConfig(block_words=40, shard_words=2000)


def reference_targets(sizes: dict, weights: dict, share: float = 1) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (share * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def check_report(
    report: list, rows: list[tuple], weights: dict | None = None, share: float = 1
):
    doc_sizes = [(row[0], row[3], len(corpus.split_words(row[1]))) for row in rows]
    assert Counter((row.doc_id, row.source, row.size) for row in report) == Counter(
        doc_sizes
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    weights = weights or {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, share).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken in [row.size * copies for copies in range(4)]
            for row in source_rows
        )
        deviation = abs(sum(row.taken for row in source_rows) - target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6


def test_job_meets_source_targets(spark, medium_dir, documents):
    rows = [(doc["doc_id"], doc["text"], None, doc["source"]) for doc in documents]
    check_report(jobs.source_mix(spark, medium_dir).collect(), rows)


@pytest.mark.parametrize(
    "weights, share", [(None, 1), ({"a": 1, None: 2, "absent": 9}, 5)]
)
def test_report_and_mix_handle_edge_cases(spark, weights, share):
    docs_df = corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    plan = mixing.plan_mix(
        docs_df, weights or jobs.SOURCE_WEIGHTS, SMALL_SHARDS._replace(share=share)
    )
    report = mixing.build_mix_report(plan).collect()
    mixed_df = mixing.apply_mix_plan(docs_df, plan)
    check_report(report, corpus.make_edge_case_rows(), weights, share)
    actual = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and set(actual) <= set(docs_df.collect())
    assert sum(len(corpus.split_words(row.text)) for row in actual) == sum(
        row.taken for row in report
    )


def test_shards_are_balanced_mixed_and_independent_of_partitioning(
    spark, as_on_a_cluster
):
    rows = [
        (doc_id, "w " * (5 + doc_id % 11), None, "aaaabc"[doc_id % 6])
        for doc_id in range(3000)
    ]

    def collect_report(num_partitions: int) -> list:
        with support.settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            plan = mixing.plan_mix(
                corpus.make_documents_df(spark, rows, num_partitions), [1], SMALL_SHARDS
            )
            return sorted(mixing.build_mix_report(plan).collect())

    report = collect_report(2)
    shards = defaultdict(dict)
    assert report == collect_report(5)
    for row in report:
        for shard_id, position in row.places or ():
            assert shards[shard_id].setdefault(position, row) is row
    assert len(shards) in (15, 16)
    for shard in shards.values():
        assert sorted(shard) == list(range(len(shard)))
        assert sum(row.size for row in shard.values()) == pytest.approx(
            30_000 / len(shards), rel=0.1
        )
        assert len({shard[position].source for position in range(40)}) == 3


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    group_sizes, trials = [4, 0, 3, 1, 2], 12_000
    sample = multivariate_hypergeometric(
        lit(group_sizes).cast("array<long>"), lit(4), col("id")
    )
    total_probability = 0
    for counts, frequency in spark.range(trials).groupBy(sample).count().collect():
        probability = math.prod(map(math.comb, group_sizes, counts)) / math.comb(10, 4)
        assert sum(counts) == 4 and abs(
            frequency - trials * probability
        ) < 4.5 * math.sqrt(trials * probability)
        total_probability += probability
    assert total_probability == pytest.approx(1)


def test_shard_allocations_sum_to_quotas(spark):
    quotas, num_shards = [300_000, 7, 0, 100_000], 101
    quotas_df = spark.range(1).select(lit(quotas).cast("array<long>").alias("quotas"))
    shard_ids, allocations, offsets = map(
        np.array,
        zip(
            *sorted(
                allocate_shard_quotas(quotas_df, sum(quotas), num_shards, 1).collect()
            )
        ),
    )
    assert (
        shard_ids.tolist() == list(range(num_shards))
        and allocations.sum(axis=0).tolist() == quotas
    )
    assert (
        np.ptp(allocations.sum(axis=1)) == 1
        and (offsets == allocations.cumsum(axis=0) - allocations).all()
    )
    assert allocations[:, 0].std() == pytest.approx(
        math.sqrt(sum(quotas) / num_shards * 0.75 * 0.25), rel=0.25
    )


def test_empty_table(spark):
    docs_df = corpus.make_documents_df(spark, [])
    plan = mixing.plan_mix(docs_df, jobs.SOURCE_WEIGHTS)
    assert (
        mixing.build_mix_report(plan).collect()
        == mixing.apply_mix_plan(docs_df, plan).collect()
        == []
    )
