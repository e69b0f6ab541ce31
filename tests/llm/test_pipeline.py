import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from ladinglab.llm.tables import read_table
from ladinglab.sources.scratch import materialize, get_shared_folder
from tests.llm.corpus import documents, make_edge_case_rows


def test_each_filter_removes_only_its_target_document(spark, medium_dir):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]

    def select_texts(condition: str) -> list[str]:
        matching_df = labelled_df.filter(
            f"lang = 'en' AND n_chars BETWEEN 1000 AND 3000 AND {condition}"
        )
        text_by_prefix = {
            row.text[:30]: row.text for row in matching_df.orderBy("doc_id").collect()
        }
        return [
            text
            for text in text_by_prefix.values()
            if not any(item in text for item in items)
        ]

    *clean_texts, base_text = select_texts("quality = 1 AND toxic = 0")[:6]
    # Synthetic bad documents derived from sample texts, one for each filter to reject.
    bad_text_by_stage = {
        "quality": "!! ".join(base_text.upper().split()),
        "toxicity": select_texts("quality = 1 AND toxic = 1")[0],
        "near_duplicates": clean_texts[0] + " The end.",
        "decontamination": f"{base_text} {items[0]}",
    }
    docs = documents(spark, enumerate([*clean_texts, *bad_text_by_stage.values()]))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, medium_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert [row.text for row in docs.exceptAll(filtered_df).collect()] == [
            bad_text_by_stage[name]
        ]
        docs = filtered_df
    digests = dict(
        tokenize(spark, docs, medium_dir).select("doc_id", "decoded_sha256").collect()
    )
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in enumerate(clean_texts)
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, small_dir, name, stage):
    docs = documents(spark, make_edge_case_rows())
    result = stage(spark, docs, small_dir)
    assert (
        result.count() == docs.count()
        if name == "bpe"
        else result.exceptAll(docs).isEmpty()
    )
    assert stage(spark, documents(spark, []), small_dir).isEmpty()


def test_run_keeps_most_documents_and_cleans_up_intermediate_tables(spark, small_dir):
    existing_paths = set(Path(get_shared_folder(spark)).glob("step-*"))
    encoded_df = corpus_pipeline.run(spark, small_dir)
    assert len(set(Path(get_shared_folder(spark)).glob("step-*")) - existing_paths) == 1
    assert (
        0.6
        < encoded_df.count() / read_table(spark, small_dir, "documents").count()
        < 0.9
    )
