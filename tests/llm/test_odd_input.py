"""Every operator on null, empty, repeated and very long rows, on clashing columns and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from paywatch.llm import chat, decontamination, language, near_duplicates, packing, personal_data, quality, repeated_lines, repeated_text, token_files
from paywatch.session import materialize, work_folder
from tests.llm.rows import docs, odd_docs, prose


def files(df):
    path = work_folder(df.sparkSession, "ids") + "/files"
    token_files.write_token_files(df, path)
    return token_files.read_token_files(df.sparkSession, path)


OPERATORS = {
    "near_duplicates": near_duplicates.near_duplicate_components,
    "repeated_lines": repeated_lines.drop_repeated_lines,
    "repeated_text": repeated_text.remove_repeated_text,
    "personal_data": personal_data.find_personal_data,
    "quality": lambda df: quality.judge_quality(materialize(quality.text_statistics(df), "measured")),
    "language": lambda df: language.identify_language(df, language.fit_language_model(df)),
    "token_files": files,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_row(spark, name):
    df = odd_docs(spark)
    rows = OPERATORS[name](df).collect()
    assert len(rows) == df.count()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in df.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](odd_docs(spark).limit(0)).collect() == []


def test_packing_takes_every_row(spark):
    df = odd_docs(spark)
    assert packing.pack_documents(df).where("piece = 0").count() == df.count()
    assert packing.pack_documents(df.limit(0)).collect() == []


def test_filters_keep_columns_and_rows_without_id(spark):
    df = odd_docs(spark)
    benchmark = spark.createDataFrame([(1, prose(5, 20)), (None, "a"), (2, None)], "item_id bigint, text string")
    clean = decontamination.remove_leaks(df, benchmark)
    assert clean.columns == df.columns and clean.count() == df.count()
    assert decontamination.remove_leaks(df.limit(0), benchmark.limit(0)).collect() == []
    first = near_duplicates.keep_first_of_each(df)
    assert first.columns == df.columns
    assert first.where("doc_id IS NULL").count() == 1 and first.where("doc_id = 10").count() == 0


def test_chat_handles_null_and_repeated_turns(spark):
    # Made-up turns.
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, 1, "assistant", "yes"), (2, 1, "system", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("part", F.lit("x"))
    assert sorted(str(r.conv_id) for r in chat.format_conversations(turns).collect()) == ["1", "2", "None"]
    assert chat.format_conversations(turns.limit(0)).collect() == []


def test_tokenizer_folder_is_set():
    assert os.path.exists(packing.default_tokenizer())


def test_unlabelled_texts_have_no_language(spark):
    df = docs(spark, ["some words"]).withColumn("lang", F.lit(None).cast("string"))
    assert language.identify_language(df, language.fit_language_model(df)).first().lang_pred == "und"
