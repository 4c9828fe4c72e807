"""Tests that validation finds foreign key and uniqueness violations without shuffling full rows."""

from reelspark.operators.constraints import with_broken_rules
from reelspark.schema import VIEWING_HISTORY
from tests.support import NOW, rows


def test_rows_are_not_shuffled_when_parent_tables_exceed_broadcast_threshold(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    views = spark.range(30_000).selectExpr(
        "id % 29990 AS view_id",
        "if(id IN (0, 100), -1, id) AS user_id",
        "if(id = 100, -1, id) AS movie_id",
        "nullif(id, 100) AS device_id",
        "timestamp_ntz '2024-01-01' AS start_time",
        "timestamp_ntz '2024-01-02' AS end_time",
        "50 AS viewed_percentage",
        "timestamp_ntz '2024-01-02' AS created_at",
    )
    parent_ids = spark.range(30_000)
    parent_tables = {
        fk.parent: parent_ids.toDF(fk.name) for fk in VIEWING_HISTORY.foreign_keys
    }
    validated_df = with_broken_rules(views, VIEWING_HISTORY, parent_tables, NOW)
    validated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert rows(validated_df.groupBy("broken_rules").count()) == [
        ("", 29_989),
        ("device_id:not_null, user_id:foreign_key, movie_id:foreign_key", 1),
        ("user_id:foreign_key", 1),
        ("view_id:unique", 9),
    ]
