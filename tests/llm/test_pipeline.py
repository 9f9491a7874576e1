"""Tests that each pipeline stage catches its injected bad records and preserves clean documents."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from bolsamart.llm.vocabularies import BYTE_BPE, read_vocabulary
from bolsamart.scratch import materialize
from tests.llm.corpus import apply_random_edits, make_random_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_tables(spark, data_dir, documents=(), labels=(), benchmark=()):
    for name, rows, schema in [
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", benchmark, "item_id long, text string"),
    ]:
        spark.createDataFrame(list(rows), schema).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_stages_produce_expected_output_in_sequence(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text, texts = make_random_text(rng, 20), dict(
        enumerate(make_random_text(rng, 150) for _ in range(200))
    )
    toxic_ids = set(range(150, 200))
    # The insult and the password are synthetic test data.
    texts |= {doc_id: f"{texts[doc_id]}{' grumblewit' * 4}" for doc_id in toxic_ids}
    texts |= {
        200: texts[0],
        201: apply_random_edits(rng, texts[1], 1),
        202: benchmark_text,
        203: None,
        204: "",
    }
    input_texts = texts | {
        2: f"{texts[2]}. {benchmark_text}.",
        3: f"{texts[3]} password=hunter22",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), -1, "extra")
        for doc_id, text in input_texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(10, 190)]
    data_dir = write_tables(
        spark, tmp_path, [*rows, rows[5]], labels, [(1, benchmark_text)]
    )

    docs, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, previous_docs = materialize(stage(spark, docs, data_dir)), docs
        assert docs.dtypes == previous_docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    clean_ids = [*range(150), 203, 204]
    assert doc_ids_by_stage == [
        sorted([*clean_ids, 5, 200, 201, 202]),
        sorted([*clean_ids, 202]),
        clean_ids,
        clean_ids,
    ]
    edited_texts = {2: f"{texts[2]}. .", 3: f"{texts[3]} password=[SECRET]"}
    assert {row.doc_id: row.n_chars for row in docs.collect()} == {
        doc_id: len(edited_texts[doc_id]) if doc_id in edited_texts else -1
        for doc_id in clean_ids
    }

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_buffer(read_vocabulary(BYTE_BPE))
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == {doc_id: edited_texts.get(doc_id, texts[doc_id] or "") for doc_id in clean_ids}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
