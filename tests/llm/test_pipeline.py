import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.tokenizing import default_tokenizer_path
from rollbook.storage.workspace import materialize
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import rows_of


def test_each_stage_processes_previous_stage_output(spark, dice):
    clean_rows = [
        (100 + i, generate_text(dice, 6, lang), lang, f"source{i % 2}")
        for i, lang in enumerate([*SYLLABLES] * 40)
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + make_edge_case_rows())
    )
    columns = docs.columns
    clean_ids = Counter(row[0] for row in clean_rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        per_doc_df = (
            docs.selectExpr("inline(pieces)").where("start = 0")
            if name == "packing"
            else docs
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in rows_of(per_doc_df.select("doc_id"))
        )

    assert ids_by_stage["language_id"] == clean_ids + Counter(
        [1, 1, 1, 2, None, None, 6, 7]
    )
    assert ids_by_stage["exact_dedup"] == clean_ids + Counter([1, 2, None, 6, 7])
    assert ids_by_stage["simhash_near_dedup"] == clean_ids + Counter([1, 2, None, 6])
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["simhash_near_dedup"])
        and max(ids_by_stage["mixing"].values()) > 1
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_unlabelled_documents_are_kept_unless_dictionaries_are_provided(spark, dice):
    docs = documents(
        spark,
        [
            (1, generate_text(dice, 6), None, None),
            (2, "Ωμέγα", None, None),
            (3, None, None, None),
        ],
    )
    assert corpus_pipeline.identify_language(spark, docs, "unused").count() == 3
    filtered_df = corpus_pipeline.identify_language(
        spark, docs, "unused", {"aa": generate_text(dice, 900).lower().encode()}
    )
    assert rows_of(filtered_df.select("doc_id")) == [(1,)]


SUBPROCESS_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from rollbook import build_session
from rollbook.llm import collocations, jaccard_join, repeat_dedup, sentence_dedup, token_alignment, vector_search

settings = {"spark.sql.shuffle.partitions": "2", "spark.default.parallelism": "2", "spark.driver.memory": "2g"}
settings["spark.driver.extraJavaOptions"] = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
spark = build_session("local[4]", settings)
reports = [
    lambda spark, _: corpus_pipeline.run(spark, ".", "sequences", masked=True),
    jaccard_join.similar_document_report,
    token_alignment.token_alignment_report,
    collocations.collocation_report,
    repeat_dedup.repeat_removal_report,
    sentence_dedup.sentence_removal_report,
    vector_search.nearest_neighbour_report,
]
assert all(ThreadPoolExecutor(4).map(lambda report: report(spark, sys.argv[2]).collect(), reports))
"""


def test_pipeline_writes_masked_sequences_without_package_on_workers(
    spark, dice, tiny_dir, tmp_path
):
    texts = [generate_text(dice, 6) for _ in range(30)]
    write_documents(
        tmp_path,
        [
            (doc_id, f"{text} kim@home.example", "aa", "web")
            for doc_id, text in enumerate(texts)
        ],
    )
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        str(Path(corpus_pipeline.__file__).parent),
        tiny_dir,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, "\n".join(
        line for line in result.stderr.splitlines() if not line.startswith("\tat ")
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert sequences
    for sequence, piece in (
        (sequence, piece) for sequence in sequences for piece in sequence["pieces"]
    ):
        expected = [
            *tokenizer.encode(
                f"{texts[piece['doc_id']]} [EMAIL]", add_special_tokens=False
            ).ids,
            2,
        ]
        token_ids = np.frombuffer(sequence["ids"], "<u2")[piece["offset"] :][
            : piece["length"]
        ]
        assert token_ids.tolist() == expected[piece["start"] :][: piece["length"]]


def test_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert "sequence_id" in packed_df.columns and rows_of(packed_df) == []
