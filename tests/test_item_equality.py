"""Items as values: what makes two equal, and edits that keep whatever they do not name."""

from pyspark.sql import functions as F
from kvshift.plans.history_jobs import same_item
from kvshift.plans.raw_items import edit_documents, rename_members


def test_items_are_equal_whatever_the_order_of_their_members(spark):
    # Made-up items: one in another order, numbers that differ from text and in their digits, and a missing one.
    pairs = [
        ('{"a":{"s":"x"},"b":[1,{}]}', '{"b":[1,{}],"a":{"s":"x"}}', True),
        ('{"a":1}', '{"a":"1"}', False),
        ('{"a":1.0}', '{"a":1.00}', False),
        ('{"a":[1,2]}', '{"a":[2,1]}', False),
        ('{"a":{}}', '{}', False),
        (None, '{"a":1}', None),
    ]
    rows = spark.createDataFrame(pairs, "a string, b string, expected boolean")
    assert all(r.found == r.expected for r in rows.select("expected", same_item("a", "b").alias("found")).collect())


def test_editing_documents_keeps_values_of_any_other_shape(spark):
    # Made-up results values: whole documents, and ones that are no tagged maps.
    texts = {
        '{"l":[{"m":{"a":{"s":"x"},"b":null}},{"m":{}}]}': '{"l":[{"m":{"A":{"s":"x"},"b":null}},{"m":{}}]}',
        '{"l":[{"m":5},{"m":{"a":1}},null,"t"]}': '{"l":[{"m":5},{"m":{"A":1}},null,"t"]}',
        '{"l":[{"m":{"a":1},"s":"t"}],"z":3}': '{"l":[{"m":{"A":1},"s":"t"}],"z":3}',
        '{"l":5}': '{"l":5}',
        '{"m":{"a":1}}': '{"m":{"a":1}}',
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    edited = edit_documents(F.try_parse_json("t"), lambda found: rename_members(found, {"a": "A"}))
    assert {r.t: r.e for r in rows.select("t", F.to_json(edited).alias("e")).collect()} == texts
