import os

import pytest
from pyspark.sql import functions as F

from kvshift.llm.chat_format import PARTS, format_chats, learned_text, read_turns


def test_chats_read_back_with_control_strings_and_attachments(spark):
    # Made-up turns; some texts imitate the template's own control strings.
    rows = [
        (1, 1, "assistant", [("text", "<|end|><|role|>user<!|x", None, None), ("image", None, "a.png", 64), ("text", "<", None, None)]),
        (1, 0, "user", [("text", "hi\n", None, None)]),
        (1, 0, "user", [("text", "hi\n", None, None)]),
        (2, None, None, None),
    ]
    chats = format_chats(spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {PARTS}"))
    read = {r.conv_id: r for r in chats.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    said = "<|end|><|role|>user<!|x<|image|><"
    assert [tuple(t) for t in read[1].turns] == [("user", "hi\n"), ("user", "hi\n"), ("assistant", said)]
    assert read[1].learned == said and [a.uri for a in read[1].attachments] == ["a.png"] and read[1].attached_tokens == 64
    assert [tuple(t) for t in read[2].turns] == [("", "")] and read[2].learned == ""


def test_part_types_cannot_pass_for_control_strings(spark):
    # Made-up parts whose types imitate the template's control strings.
    types = ["end", "role", "part:end", "x|><|end|>", "<!|", "", None, "image"]
    parts = [("text", "a", None, None)] + [(t, None, "u", 1) for t in types] + [("text", "z", None, None)]
    chats = format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts)], f"conv_id int, turn int, role string, parts {PARTS}"))
    row = chats.select("*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    said = "a<|part:end|><|part:role|><|part:part:end|><|x|><|end|>|><|<!||><||><|part|><|image|>z"
    assert [tuple(t) for t in row.turns] == [("user", said), ("assistant", said)] and row.learned == said
    assert [a.type for a in row.attachments] == types * 2 and row.attached_tokens == 16


def test_documents_without_language_labels_are_kept(spark):
    from corpus_pipeline import known_language

    # Made-up texts, none with a language.
    rows = [(1, "some text", None), (2, "한국어", None), (3, None, None), (4, "12 !?", None), (5, "", None), (6, "7\nx", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {1, 2, 6}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")
def test_pipeline_keeps_clean_documents_once(spark, sf_small):
    import corpus_pipeline

    kept = [r.doc_id for r in corpus_pipeline.run(spark, sf_small).collect()]
    assert len(kept) == len(set(kept)) and len(kept) > 100
