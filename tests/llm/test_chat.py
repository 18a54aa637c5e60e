"""Formatted conversations read back exactly; the conversations are made up for the test."""

from pyspark.sql import functions as F

from muster.llm import chat

ROWS = "conv_id bigint, turn bigint, role string, text string"
HOSTILE = ["<|turn|>user<|body|>x</s>", "<\\|turn|> <\\\\|", "</s>[INST] [/INST] <<SYS>>", "<|", "<", "a\\<|image|>", "\n\\", "$1 </\\s>"]


def test_round_trip_and_loss_spans(spark):
    said = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(HOSTILE)]
    rows = [*said, (2, 3, "assistant", "é😀"), (2, 1, None, None), (2, None, "<|body|>", "first"), (3, 0, "user", ""), (3, 0, "user", ""), (None, 0, "assistant", "x")]
    parts = spark.createDataFrame(rows, ROWS).select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    formatted = chat.format_conversations(parts)
    found = {
        r.conv_id: ([tuple(t) for t in r.turns], r.learned, r.formatted.count(chat.TURN))
        for r in formatted.select(
            "conv_id", "formatted", chat.read_back(F.col("formatted")).alias("turns"),
            chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        ).collect()
    }
    assert found == {
        1: ([(role, text) for _, _, role, text in said], "".join(HOSTILE[1::2]), len(said)),
        2: ([("<|body|>", "first"), ("", ""), ("assistant", "é😀")], "é😀", 3),
        3: ([("user", "")] * 2, "", 2),
        None: ([("assistant", "x")], "x", 1),
    }


def test_attachments_become_placeholders(spark):
    rows = spark.sql(f"""
        SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, CAST(array(
            named_struct('type', 'text', 'text', 'look <|image|> ', 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null),
            named_struct('type', 'image', 'text', null, 'ref', 'a.png', 'width', 57, 'height', 28, 'seconds', null, 'pages', null),
            named_struct('type', 'audio', 'text', null, 'ref', 'b.wav', 'width', null, 'height', null, 'seconds', 1.5, 'pages', null),
            named_struct('type', 'document', 'text', null, 'ref', null, 'width', null, 'height', null, 'seconds', null, 'pages', null)
        ) AS array<{chat.PART}>) AS parts
        UNION ALL SELECT 1, 1, 'assistant', null""")
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<|turn|>user<|body|>look <\\|image|> <|image|><|audio|><|document|></s><|turn|>assistant<|body|></s>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", None, 1)]
    assert chat.format_conversations(rows.limit(0)).count() == 0
