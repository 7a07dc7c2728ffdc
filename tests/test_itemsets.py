"""Test frequent itemset counting when no input can be broadcast."""

from itertools import combinations

from playlake.operators import itemsets
from tests.compare import collect_sorted_rows
from tests.rows import make_dataframe


def test_counts_large_baskets_in_tiles_and_prunes_infrequent_pairs_before_join(
    cluster_like, monkeypatch
):
    join_input_counts = []
    original_join = itemsets.lookup_join

    def count_and_join(df, lookup_df, on, *args, **kwargs):
        if on == ["rank_1", "rank_2"]:
            join_input_counts.append(df.count())
        return original_join(df, lookup_df, on, *args, **kwargs)

    monkeypatch.setattr(itemsets, "lookup_join", count_and_join)
    monkeypatch.setattr(itemsets, "MASKED_BASKETS", 0)
    baskets = [range(12), range(12), range(12, 24), range(12, 24), range(24)]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = make_dataframe(cluster_like, rows, "basket int, item int")
    itemsets_df = itemsets.find_frequent_itemsets(
        basket_items_df, ["basket"], "item", 3, [3]
    )
    triples = [*combinations(range(12), 3), *combinations(range(12, 24), 3)]
    assert collect_sorted_rows(itemsets_df.select("members.item", "baskets")) == [
        ([*items], 3) for items in triples
    ]
    assert join_input_counts == [3 * 2 * 66]
