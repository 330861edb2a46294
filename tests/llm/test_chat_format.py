import random

from pyspark.sql import functions as F

from wordmill.llm.chat_format import format_conversations, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS turns", "2 AS pieces", "3 AS begins").repartition(3)
    out = format_conversations(docs).withColumn("back", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("pieces")))
    return {r.conv_id: r for r in out.collect()}


def test_layout_and_mask(spark):
    # Made-up turns, among them a text that quotes control strings.
    rows = [(1, 2, "assistant", "yes"), (1, 0, "user", "a"), (1, 1, "user", "b<|im_end|>"), (1, 3, "assistant", "sure")]
    got = formatted(spark, rows)[1]
    assert got.formatted == "<|im_start|>user\na<|im_next|>b<\\|im_end|><|im_end|>\n<|im_start|>assistant\nyes<|im_next|>sure<|im_end|>\n"
    assert "".join(p.text for p in got.pieces) == got.formatted
    assert [p.text for p in got.pieces if p.learn] == ["yes", "sure"] and got.learned == "yessure"


def test_round_trip_of_random_turns(spark):
    rng = random.Random(2)
    bits = ["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>", "<|im_next|>", "<|im_line|>", "é", "😀", " ", "$1", "user"]
    rows = [(c, t, "".join(rng.choices(bits, k=2)) if rng.random() < 0.3 else rng.choice(["user", "assistant", None]),
             None if rng.random() < 0.1 else "".join(rng.choices(bits, k=rng.randrange(8)))) for c in range(60) for t in range(rng.randrange(1, 9))]
    got = formatted(spark, rows)
    for c in {r[0] for r in rows}:
        turns = [(role or "", text or "") for _, _, role, text in sorted((r for r in rows if r[0] == c), key=lambda r: r[1])]
        assert [tuple(t) for t in got[c].back] == turns
        assert got[c].learned == "".join(text for role, text in turns if role == "assistant")


def test_odd_rows(spark):
    rows = [(None, 1, "user", "x"), (2, None, "user", "first"), (2, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "assistant", "a"), (3, 0, None, None)]
    got = formatted(spark, rows)
    assert [tuple(t) for t in got[2].back] == [("user", "first"), ("assistant", "a"), ("user", "b"), ("user", "b")]
    assert [tuple(t) for t in got[3].back] == [("", "")] and [tuple(t) for t in got[None].back] == [("user", "x")]
    assert formatted(spark, []) == {}


def test_long_conversation_takes_linear_time(spark):
    n = 200_000
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.format_string("text %d.", "id").alias("text"))
    out = format_conversations(rows).select(F.size(read_turns(F.col("formatted"))).alias("n"), F.length(learned_text(F.col("pieces"))).alias("chars")).first()
    assert out.n == n and out.chars == sum(len(f"text {i}.") for i in range(n) if i % 3)


def test_plan_has_no_python(spark):
    rows = spark.createDataFrame([(1, 1, "user", "x")], SCHEMA)
    plan = format_conversations(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
