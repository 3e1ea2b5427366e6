from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from rare_events.llm import jobs
from rare_events.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks
from tests.llm import corpus


def reference_passages(lines: list[str]) -> list[range]:
    word_counts = [len(corpus.split_words(line)) for line in lines]
    passages = []
    for start in range(len(lines)):
        ends = (
            end
            for end in range(start + 1, len(lines) + 1)
            if sum(word_counts[start:end]) > 50
        )
        if (end := next(ends, None)) and sum(word_counts[start + 1 : end]) <= 50:
            passages.append(range(start, end))
    return passages


def reference_chunks(lines: list[str]) -> list[range]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        ((left << 1 | left >> 63) % 2**64 ^ right) ^ 2**63
        for left, right in pairwise([*hashes, 0])
    ]
    boundaries = [
        end
        for end in range(2, len(lines) - 1)
        if rolling_hashes[end - 2] > rolling_hashes[end - 1] <= rolling_hashes[end]
    ]
    blocks = [
        range(start, end)
        for start, end in pairwise([0, *boundaries, len(lines)])
        if end - start > 1
    ]
    return sorted({*blocks, *reference_passages(lines)}, key=lambda chunk: chunk.start)


def reference_line_dedup(rows: list[tuple]) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        lines, removed = (text or "").split("\n"), set()
        for chunk in reference_chunks(lines):
            content = "\n".join(lines[line_no] for line_no in chunk)
            if content in seen and corpus.split_words(content):
                removed.update(chunk)
            seen.add(content)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = doc_id, text and deduped_text, len(removed)
    return Counter(results[row[:2]] for row in rows)


def test_job_matches_sequential_reference(spark, medium_dir, documents):
    expected = reference_line_dedup([(doc["doc_id"], doc["text"]) for doc in documents])
    assert (
        Counter(map(tuple, jobs.without_repeated_lines(spark, medium_dir).collect()))
        == expected
    )
    assert (
        50 < sum(num_removed > 0 for _, _, num_removed in expected) < len(documents) / 2
    )


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_handles_edge_cases_and_hash_collisions(spark, as_on_a_cluster, hash_bits):
    rows = corpus.make_edge_case_rows() + [
        (1, "\n\n\n"),
        (2, "\n\n\n"),
        (3, (corpus.generate_text(3, 60) + "\n") * 9),
    ]
    spaced_text = corpus.generate_text(4, 90, per_line=7).replace(
        "\n", " \r\n\n\t\x85\u2028"
    )
    rows += [
        (4, f"\n{spaced_text}\n"),
        (5, f"new\n\n{spaced_text}"),
        (6, "word\n" * 2000),
    ]
    docs_df = corpus.make_documents_df(spark, rows)
    deduped_df = remove_duplicate_chunks(
        docs_df, ChunkingConfig(hash_bits=hash_bits), removed_col="removed"
    )
    actual = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns
    results = Counter((row.doc_id, row.text, len(row.removed)) for row in actual)
    assert results == reference_line_dedup(rows)
    assert all(
        row[name] == name
        for row in actual
        for name in corpus.CONFLICTING_COLUMNS
        if name != "removed"
    )


def test_removes_duplicate_block_at_any_offset_and_keeps_other_lines(spark):
    block = corpus.generate_text("block", 480)
    passage = corpus.generate_text("passage", 51, per_line=51)
    prefixes = {
        doc_id: corpus.generate_text(doc_id, 12 * doc_id) for doc_id in range(1, 9)
    }
    rows = [
        (doc_id, f"{prefix}\n{block}\nend {doc_id}")
        for doc_id, prefix in prefixes.items()
    ]
    rows += [
        (doc_id, f"Menu\nstart {doc_id}\n{passage}\nend {doc_id}")
        for doc_id in (20, 21)
    ]
    rows += [(30, rows[0][1])]
    deduped_df = remove_duplicate_chunks(
        corpus.make_documents_df(spark, rows), drop_emptied=True
    )
    actual = dict(deduped_df.select("doc_id", "text").collect())
    assert actual[1] == rows[0][1] and 30 not in actual
    for doc_id in range(2, 9):
        assert actual[doc_id] == f"{prefixes[doc_id]}\nend {doc_id}"
    assert passage in actual[20] and actual[21] == "Menu\nstart 21\nend 21"


def test_removes_short_duplicate_passage_regardless_of_line_wrapping(spark):
    rows, expected = [], {}
    for width in (1, 5, 17, 26, 50):
        passage = corpus.generate_text(f"wrapped {width}", 51, per_line=width)
        for copy_index in range(6):
            doc_id = 10 * width + copy_index
            prefix, suffix = (
                corpus.generate_text(f"{side} {doc_id}", 30)
                for side in ("before", "after")
            )
            rows.append((doc_id, f"{prefix}\n{passage}\n{suffix}"))
            expected[doc_id] = f"{prefix}\n{suffix}" if copy_index else rows[-1][1]
    deduped_df = remove_duplicate_chunks(corpus.make_documents_df(spark, rows))
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


def test_empty_table(spark):
    assert remove_duplicate_chunks(corpus.make_documents_df(spark, [])).collect() == []
