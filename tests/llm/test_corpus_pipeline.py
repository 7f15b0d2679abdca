"""The corpus stages on rows whose ids are null or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from bidlens.llm import byte_pairs
from bidlens.llm.queries import MULTILINGUAL_RANKS, tokenizer_file
from tests.llm.test_text_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, row string"


def table(spark, rows):
    return spark.createDataFrame([(k, text, "en", "web", len(text), f"own {k}") for k, text in rows], COLUMNS).repartition(3)


def test_one_row_of_each_group_stays_whatever_its_id(spark, scratch_dir):
    # made-up texts: a row delivered twice, a copy without an id, and texts that have no id or share one
    twice, alone, unnamed, other = (prose(k, 120) for k in range(4))
    docs = table(spark, [(1, twice), (1, twice), (None, twice), (2, alone), (None, unnamed), (None, unnamed), (2, other)])
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir)
    expected = Counter([(1, twice), (2, alone), (None, unnamed), (2, other)])
    assert once.columns == docs.columns and Counter((r.doc_id, r.text) for r in once.collect()) == expected
    cut = corpus_pipeline.cut_repeated_passages(spark, once, scratch_dir)
    assert Counter((r.doc_id, r.text) for r in cut.collect()) == expected


def test_passages_are_cut_row_by_row(spark, scratch_dir):
    passage, own = prose(10, 50), [prose(k, 60) for k in (11, 12, 13)]
    docs = table(spark, [(1, f"{own[0]} {passage}"), (1, own[1]), (None, f"{own[2]} {passage}")])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, scratch_dir)
    assert Counter((r.doc_id, r.text) for r in cut.collect()) == Counter([(1, own[0]), (1, own[1]), (None, own[2])])


def test_only_the_rows_with_a_benchmark_copy_go(spark, scratch_dir):
    item, clean = prose(20, 30), prose(21, 90)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, [(1, f"{prose(22, 40)} {item}"), (1, clean), (None, f"{prose(23, 40)} {item}"), (None, clean)])
    left = corpus_pipeline.drop_benchmark_copies(spark, docs, scratch_dir)
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, clean), (None, clean)])


def test_stages_follow_one_another_on_whole_texts(spark, data_dir):
    """Every stage keeps its columns, and the ids of the last one decode to the texts before it."""
    docs, sizes = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    ranks = byte_pairs.shared_ranks(spark, tokenizer_file(MULTILINGUAL_RANKS))
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {r.doc_id: r.decoded.decode() for r in byte_pairs.decode_ids(encoded, ranks).collect()} == texts
    assert corpus_pipeline.run(spark, data_dir).count() == sizes[-1]


def test_empty_corpus_passes_through(spark, data_dir, scratch_dir):
    spark.read.parquet(f"{data_dir}/documents.parquet").limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
