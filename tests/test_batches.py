"""Seeded mini-batches: each example once, bounded batches, partition-independent."""


from textscore.operators.batches import shuffle_batches


def _place(spark, n, parts, seed, batch_size, buckets=None):
    df = spark.range(n).withColumnRenamed("id", "post_id").repartition(parts)
    return {r.post_id: (r.batch_id, r.slot) for r in shuffle_batches(df, batch_size, seed, buckets=buckets).collect()}


def test_batches_properties(spark):
    placed = _place(spark, 1000, 3, 7, 32, buckets=5)
    assert len(placed) == 1000
    assert len(set(placed.values())) == 1000
    sizes = {}
    for b, s in placed.values():
        sizes.setdefault(b, []).append(s)
    assert all(sorted(v) == list(range(len(v))) and len(v) <= 32 for v in sizes.values())
    assert sum(1 for v in sizes.values() if len(v) < 32) <= 1


def test_batches_depend_on_seed_and_key_only(spark):
    a = _place(spark, 500, 2, 11, 8, buckets=3)
    b = _place(spark, 500, 7, 11, 8, buckets=3)
    c = _place(spark, 500, 2, 12, 8, buckets=3)
    assert a == b
    assert a != c
    order = [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])]
    assert order != sorted(order)


def test_every_epoch_is_a_new_order_of_all_examples(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from textscore.operators.batches import epoch_batches, permuted_position, ranked_examples

    for n in (1, 2, 7, 64, 97):
        rows = spark.range(n).select(*[permuted_position("id", n, 5, e, rounds=8).alias(f"e{e}") for e in range(3)]).toPandas()
        assert all(sorted(rows[c]) == list(range(n)) for c in rows)

    ranked, n = ranked_examples(spark.range(3000).withColumnRenamed("id", "post_id"), seed=4)
    every = ranked.crossJoin(spark.range(5).select(F.col("id").alias("epoch")))
    placed = epoch_batches(every, n, F.col("epoch"), 32, 4).toPandas()
    placed["at"] = placed.batch_id * 32 + placed.slot
    orders = placed.pivot(index="post_id", columns="epoch", values="at").to_numpy()
    assert n == 3000 and all(sorted(o) == list(range(3000)) for o in orders.T)
    # Unrelated orders: neither positions nor neighbours agree more than by chance.
    assert abs(np.corrcoef(orders.T) - np.eye(5)).max() < 0.08
    by_place = np.argsort(orders, axis=0)
    pairs = [set(zip(o, o[1:])) for o in by_place.T]
    assert max(len(a & b) for i, a in enumerate(pairs) for b in pairs[:i]) < 12
    again = epoch_batches(ranked.repartition(3), n, 2, 32, 4).toPandas().set_index("post_id")
    assert (again.batch_id * 32 + again.slot).sort_index().tolist() == orders[:, 2].tolist()


def test_shards_are_small_and_stay_where_they_lie(spark):
    from textscore.operators.batches import ranked_examples

    ranked, n = ranked_examples(spark.range(5000).withColumnRenamed("id", "post_id"), seed=4, rows_per_shard=500)
    sizes = ranked.groupBy("shard").count()
    assert "Exchange" not in sizes._jdf.queryExecution().executedPlan().toString()
    assert n == 5000 and sizes.count() == 10 and max(r["count"] for r in sizes.collect()) < 700
    assert sorted(r.position for r in ranked.collect()) == list(range(5000))
