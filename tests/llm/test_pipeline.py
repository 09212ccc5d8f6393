"""End-to-end tests for the corpus pipeline stages, from input documents to token files."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tartan.errors import StateConflict
from tartan.llm import decontamination, queries
from tartan.llm.language_id import train_language_identifier
from tartan.llm.mixing import mix_sources
from tartan.llm.token_files import read_index, read_tokens, get_tokenizer_path
from tartan.storage import stage
from tests.llm import brute_force as brute
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(stage_fn(spark, docs, sample_dir), "stage")
        stage_outputs.append([tuple(row)[:2] for row in docs.collect()])
    language_filtered, deduplicated, clean, mixed, written = stage_outputs

    assert (
        set(language_filtered) <= set(read_table_rows(sample_dir))
        and len(language_filtered) >= 196
    )
    assert sorted(dict(deduplicated)) == sorted(
        {group for _, _, group, _ in brute.find_near_duplicates(language_filtered)}
    )
    leaks = brute.find_verbatim_leaks(
        deduplicated, read_table_rows(sample_dir, "benchmark", ("item_id", "text"))
    )
    assert leaks and sorted(clean) == sorted(
        row for row in deduplicated if row[0] not in dict(leaks)
    )
    assert set(mixed) < set(clean) and 1 < max(Counter(mixed).values()) <= 3
    mixed_words, clean_words = (
        sum(len(text.split()) for _, text in rows) for rows in (mixed, clean)
    )
    assert mixed_words == pytest.approx(clean_words, rel=0.1)
    assert Counter(doc_id for doc_id, _ in written) == Counter(
        doc_id for doc_id, _ in mixed
    )


def test_decontamination_fits_on_every_document_of_large_corpus(
    spark, odd_dir, monkeypatch
):
    def svd_spy(texts, *args, original_svd=decontamination.randomised_svd):
        fitted_texts.update(row.text for row in texts.collect())
        return original_svd(texts, *args)

    fitted_texts = set()
    rows = [(seed, generate_text(seed, 3000)) for seed in range(100)]
    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    clean_df = corpus_pipeline.keep_uncontaminated(
        spark, documents(spark, rows), odd_dir
    )
    assert sum(text in fitted_texts for _, text in rows) == len(rows)
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        seed for seed, _ in rows if seed != 77
    ]


def test_edge_case_documents_round_trip_through_token_files(spark, odd_dir, tmp_path):
    n_written = corpus_pipeline.run(spark, odd_dir, str(tmp_path)).count()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY))
    token_rows = read_tokens(read_index(spark, str(tmp_path)), str(tmp_path)).collect()
    assert len(token_rows) == n_written > 0
    assert {(row.doc_id, tokenizer.decode(row.ids[:-1])) for row in token_rows} <= set(
        read_table_rows(odd_dir)
    )


def test_token_files_match_planned_shards_and_order(spark, sample_dir, tmp_path):
    docs = queries.read_table(spark, sample_dir, "documents")
    planned_df = mix_sources(docs, queries.cyclic_weights()).placements.orderBy(
        "shard", "turn"
    )
    mixed_df = stage(corpus_pipeline.mix_by_source(spark, docs, sample_dir), "mixed")
    corpus_pipeline.write_token_files(spark, mixed_df, sample_dir, f"{tmp_path}/out")
    index_df = read_index(spark, f"{tmp_path}/out").orderBy("start")
    assert (
        index_df.select("shard", "doc_id").collect()
        == planned_df.select("shard", "key.doc_id").collect()
    )
    assert len(list((tmp_path / "out" / "tokens").iterdir())) == 8


def test_unlabelled_documents_are_filtered_by_language_only_with_saved_identifier(
    spark, odd_dir, tmp_path
):
    schema = "doc_id bigint, text string, lang string"
    foreign_syllables = "str pf ank ork wy zh ugh".split()
    labelled_df = documents(
        spark,
        [
            (1, generate_text(1, 500), "aa"),
            (2, generate_text(2, 500, foreign_syllables), "bb"),
        ],
        schema,
    )
    train_language_identifier(labelled_df).save(
        spark, path := f"{tmp_path}/languages.json"
    )
    docs = documents(
        spark,
        [*make_edge_case_rows()[:5], (50, generate_text(3, 40, foreign_syllables))],
    ).withColumn("lang", F.lit(None))
    for options, expected_ids in (
        ({}, [5, 50]),
        ({"identifier": path, "languages": ["bb"]}, [50]),
    ):
        result_df = corpus_pipeline.keep_known_languages(
            spark, docs, odd_dir, **options
        )
        assert (
            result_df.columns == docs.columns
            and [row.doc_id for row in result_df.collect()] == expected_ids
        )


def test_every_stage_handles_empty_table_with_conflicting_column_names(spark, odd_dir):
    docs = documents(spark, [], queries.SCHEMAS["documents"])
    for _, stage_fn in corpus_pipeline.STAGES:
        result_df = stage_fn(spark, docs, odd_dir)
        assert result_df.collect() == [] and (
            result_df.columns == docs.columns
            or stage_fn is corpus_pipeline.write_token_files
        )


def test_failed_run_resumes_and_completed_run_is_overwritten(
    spark, odd_dir, tmp_path, monkeypatch
):
    def make_stub_stage(name: str):
        def stage_fn(spark, docs, sf_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise OSError("this stage is made to fail")
            return docs.filter("doc_id < 5")

        return name, stage_fn

    calls, output_dir = [], f"{tmp_path}/out"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_stub_stage("first"),
            make_stub_stage("second"),
            corpus_pipeline.STAGES[-1],
        ],
    )
    with pytest.raises(StateConflict):
        corpus_pipeline.run(spark, odd_dir, odd_dir)
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, odd_dir, output_dir)
    assert corpus_pipeline.run(spark, odd_dir, output_dir).count() == 5 and calls == [
        "first",
        "second",
        "second",
    ]
    previous_files = set(Path(output_dir, "tokens").iterdir())
    assert (
        corpus_pipeline.run(spark, odd_dir, output_dir, languages=["aa"]).count() == 5
        and calls[3:] == calls[:2]
    )
    assert not previous_files & set(Path(output_dir, "tokens").iterdir())
