from wordmill.llm.template_leaks import find_leaks

# Questions made up for the test.
ITEM = "Yesterday morning Ann walked 12 km to the old market, where Ann sold 30 eggs and then went home by bus."
FILLER = "Some words that have nothing at all to do with any question in this list come first. "


def found(spark, texts, items=((7, ITEM), (8, "Too short."), (9, None))):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS window")
    return {(r.doc_id, r.item_id): r.verbatim for r in find_leaks(docs, spark.createDataFrame(list(items), "item_id long, text string")).collect()}


def test_copies_and_new_parameters(spark):
    texts = [FILLER + ITEM + " " + FILLER, FILLER + ITEM.upper(),
             FILLER + ITEM.replace("Ann", "Bob").replace("12", "7").replace("30", "41"),
             FILLER + ITEM.replace("Ann walked", "Bob walked").replace("Ann sold", "Carl sold"),
             FILLER, FILLER + ITEM[:40], None, "", "12 30 7 " * 5000, FILLER * 3000 + ITEM]
    got = found(spark, texts)
    assert {k for k, _ in got} == {0, 1, 2, 9} or {k for k, _ in got} == {0, 2, 9}
    assert got[0, 7] and got[9, 7] and not got[2, 7]


def test_numbers_may_coincide_and_short_or_dense_items_are_found_whole(spark):
    fruit = "Every day the farmer puts 3 apples and 5 pears into the basket that stands near the door."
    twice = "Every night the baker mixes 12 eggs with milk and then adds 12 spoons of sugar to the bowl."
    dense = "Sum 4 8 15 16 23 42 7 9 11 13 now"
    mixed = "Take 3 and 4 then 5 or 6 but 7 not 8 yet 9"
    items = [(1, fruit), (1, "Fruit?"), (2, twice), (3, "What is 7 plus 12?"), (4, dense), (5, mixed), (6, "Where do the old grey whales sleep?")]
    texts = [FILLER + fruit.replace("3", "4").replace("5", "4"), FILLER + twice.replace("12 eggs", "13 eggs"), FILLER + "What is 7 plus 12? " + FILLER, FILLER + dense,
             FILLER + mixed.replace("3", "30"), FILLER + "Where do the old grey whales sleep?", FILLER + "What is 7 plus 13?", FILLER + dense.replace("42", "43"), "4 8 15 16 23 42 7 9 11 " * 500]
    assert found(spark, texts, items) == {(0, 1): False, (1, 2): False, (2, 3): True, (3, 4): True, (4, 5): False, (5, 6): True}


def test_empty_tables(spark):
    assert found(spark, []) == {} and found(spark, [ITEM], []) == {}


def test_every_verbatim_item_is_found(spark, sf01):
    docs, items = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = {r.item_id: r.text for r in items.collect()}
    planted = {(d.doc_id, i) for d in docs.select("doc_id", "text").collect() for i, t in texts.items() if t in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert len(planted) > 5 and planted <= got and len(got - planted) <= len(planted) // 2
