"""Product sets are mined in more groups as there are more baskets, with the same result."""

from lodestar.plans import shop


def test_more_groups_find_the_same_sets(spark, monkeypatch):
    groups = []
    fp_growth = shop.FPGrowth
    monkeypatch.setattr(shop, "FPGrowth", lambda **settings: (groups.append(settings.get("numPartitions")), fp_growth(**settings))[1])
    baskets = spark.createDataFrame([([f"p{j}" for j in range(5) if i % (j + 2) == 0],) for i in range(1, 241)], "items array<string>").where("size(items) > 0")
    found = []
    for size in (20_000, 10):
        monkeypatch.setattr(shop, "BASKETS_PER_PART", size)
        sets = shop.frequent_itemsets(baskets, 10)
        found.append((sorted((tuple(r["items"]), r["freq"]) for r in sets.collect()),
                      sorted((r["product_id"], r["position"], tuple(r["items"])) for r in shop.itemsets_top3(sets).collect())))
    assert found[0] == found[1] and found[0][0] and found[0][1]
    assert groups[1] == baskets.count() // 10 + 1 > groups[0]


def test_no_order_line_is_split_again_for_each_of_its_items(spark):
    """Orders of many items would take time by the square of their length."""
    items = ",".join(f"p{i},{i},1" for i in (3, 1, 2, 1)) + ",,"
    log = spark.createDataFrame([("log", 1, f"act=order;plist={items}"), ("log", 2, "act=order;plist=p1,x,1")], "log_file string, line_no long, line string")
    baskets = shop.order_baskets(log)
    assert [r["items"] for r in baskets.collect()] == [["p1", "p2", "p3"]]
    assert "get(" not in baskets._jdf.queryExecution().optimizedPlan().toString()
