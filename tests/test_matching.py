"""Test entity matching against brute-force pairwise comparisons and handwritten cases."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from hemline.matching import queries
from hemline.matching import rivals as rival_search
from hemline.matching.brands import alias_groups
from hemline.matching.images import image_groups
from hemline.matching.relistings import relisted_articles
from hemline.matching.rivals import closest_rivals
from hemline.plans.silver import enrich
from tests.compare import assert_same_rows
from tests.handmade import bronze_frame, loaded
from tests.plain_python import components, current_rows, norm


def group_members_by_label(pairs) -> set[frozenset]:
    """Group members by label and return the groups with at least two members."""
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return {frozenset(group) for group in members.values() if len(group) > 1}


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_alias_groups_match_brute_force(spark):
    rng = random.Random(10)
    names = {
        "".join(rng.choices("abé\U0001f9f5", k=rng.randint(4, 7))) for _ in range(250)
    }
    names |= {"long name " * 20 + suffix for suffix in ("a", "b", "abc")}
    eligible = [name for name in names if len(name) >= 5]
    edges = [
        pair for pair in itertools.combinations(eligible, 2) if is_one_edit_apart(*pair)
    ]
    silver_df = enrich(
        bronze_frame(spark, [loaded(name, 1, brand=name) for name in names])
    )
    results = alias_groups(silver_df).select("brand_norm", "canonical_brand").collect()
    assert len(results) == len(names) and group_members_by_label(results) == components(
        edges
    )


def test_shared_image_links_at_most_100_products(spark):
    duplicate_urls = "[https://x.example/a, https://x.example/a]"
    rows = [loaded(f"A{n:03}", 1, images=duplicate_urls) for n in range(100)]
    rows += [
        loaded(f"B{n:03}", 1, images="['https://x.example/none']") for n in range(101)
    ]
    rows += [loaded("MOVED", 1, images="https://x.example/a"), loaded("MOVED", 2)]
    group_sizes = Counter(
        row[1:] for row in image_groups(bronze_frame(spark, rows)).collect()
    )
    singletons = {(f"B{n:03}", 1): 1 for n in range(101)}
    assert group_sizes == {("A000", 100): 100, ("MOVED", 1): 1, **singletons}


def assert_competitors_within_tolerance(matches_df, rows, tolerance):
    """Assert that every match is a valid competitor and that recall is at least 95%.

    Recall is the share of products with a competitor whose match is within ``tolerance`` of the
    best Jaccard similarity.
    """
    products_by_subcategory = defaultdict(list)
    for row in rows:
        tokens = set(re.findall(r"[^\W_]+", (row["title"] or "").lower()))
        has_required_fields = (
            tokens and norm(row["brand"]) and norm(row["sub_category"])
        )
        if has_required_fields and (row["selling_price_num"] or 0) > 0:
            products_by_subcategory[norm(row["sub_category"])].append((row, tokens))
    competitors = defaultdict(dict)
    for products in products_by_subcategory.values():
        for (row, tokens), (other, other_tokens) in itertools.permutations(products, 2):
            similarity = len(tokens & other_tokens) / len(tokens | other_tokens)
            if similarity >= 0.5 and norm(row["brand"]) != norm(other["brand"]):
                price_ratio = row["selling_price_num"] / other["selling_price_num"]
                competitors[row["pid"]][other["pid"]] = (similarity, price_ratio)
    matches = matches_df.collect()
    assert len({match.pid for match in matches}) == len(matches)
    for pid, competitor_pid, similarity, price_ratio in matches:
        assert (similarity, price_ratio) == competitors[pid][competitor_pid]
    best_scores = {
        pid: max(candidates.values())[0] for pid, candidates in competitors.items()
    }
    assert sum(
        row.similarity >= best_scores[row.pid] - tolerance for row in matches
    ) >= 0.95 * len(best_scores)


def test_comparable_product_prices(spark, data_dir):
    matches_df = queries.comparable_product_prices(spark, data_dir)
    assert_competitors_within_tolerance(matches_df, current_rows(data_dir), 0.1)


@pytest.mark.parametrize("tolerance", [0.0, 0.1])
def test_finds_competitors_among_short_and_long_titles(spark, tolerance):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        brand = rng.choice(["big", "big", "big", "small", "tiny"])
        vocab_size = rng.choice([6, 14, 60])
        token_count = rng.randint(1, vocab_size * 2 // 3)
        tokens = [
            f"w{token_id}" for token_id in rng.sample(range(vocab_size), token_count)
        ]
        tokens += rng.sample([brand, f"code{i}"], rng.randint(0, 2))
        fields = {
            "brand": brand,
            "title": " ".join(tokens),
            "selling_price_num": 1.0 + i,
        }
        rows.append(loaded(f"P{i}", 1, **fields))
    matches_df = closest_rivals(enrich(bronze_frame(spark, rows)), tolerance=tolerance)
    assert_competitors_within_tolerance(matches_df, rows, tolerance)


def test_candidate_pairs_scale_near_linearly_and_include_low_similarity_competitors(
    spark, monkeypatch
):
    """Titles use 8 of 500 tokens. Every tenth shares 6 with a competitor and has no near-duplicate."""
    rng = random.Random(14)
    rows = []
    pair_counts = []
    original_search = rival_search._likely_matches
    for i in range(8000):
        tokens = rng.sample(range(500), 8)
        if i % 10 == 1:
            tokens[2:] = rows[-1]["title"].split()[2:]
        fields = {"brand": f"b{i % 7}", "title": " ".join(map(str, tokens))}
        rows.append(loaded(f"P{i}", 1, **fields))

    def search_and_count_pairs(*args):
        pairs_df = original_search(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(rival_search, "_likely_matches", search_and_count_pairs)
    for size in (4000, 8000):
        matches_df = closest_rivals(enrich(bronze_frame(spark, rows[:size])))
        assert matches_df.where("pid LIKE '%1'").count() >= 0.95 * size / 10
    assert pair_counts[1] <= 2.5 * pair_counts[0]


def test_finds_low_similarity_competitors_in_dense_subcategory(spark):
    """Titles use 9 of 70 tokens and are generated in cross-brand pairs that share 6 tokens."""
    rng, rows = random.Random(15), []
    for pair_start in range(0, 3000, 2):
        token_pool = [f"w{token_id}" for token_id in rng.sample(range(70), 12)]
        for i, tokens in enumerate((token_pool[:9], token_pool[3:]), pair_start):
            fields = {
                "brand": f"b{i % 7}",
                "title": " ".join(tokens),
                "selling_price_num": 1.0,
            }
            rows.append(loaded(f"P{i}", 1, **fields))
    assert_competitors_within_tolerance(
        closest_rivals(enrich(bronze_frame(spark, rows))), rows, 0.1
    )


def test_relistings_must_match_on_all_shared_attributes(spark):
    def make_product(
        pid, details='{"Fit": "Slim"}', price=1000.0, title="Navy Cotton Tee", **fields
    ):
        return loaded(
            pid,
            1,
            title=title,
            product_details=details,
            actual_price_num=price,
            **fields,
        )

    rows = [
        make_product("A"),
        make_product(
            "B",
            "[{'fit': ' SLIM'}, {'Care': 'Cold'}]",
            1090.0,
            "COTTON TEE, na\u200bvy",
            brand=" acme\t",
        ),
        make_product("b ", None, None, brand=None),
        make_product("OTHER FIT", '{"Fit": "Boxy"}'),
        make_product("OTHER PRICE", price=1500.0),
        make_product("OTHER BRAND", brand="Elite"),
        make_product("OTHER TITLE", title="Navy Cotton Tee, Set of 2"),
        make_product("NO BRAND", brand=""),
        make_product("no brand", brand=None),
        make_product("NO BRAND EITHER", brand=None),
        make_product("NO PRICE", price=0.0),
    ]
    expected_matches = [(pid, "A", 3, "content") for pid in ("A", "B", "b ")]
    expected_matches += [
        (pid, "NO BRAND", 2, "key") for pid in ("NO BRAND", "no brand")
    ]
    matched_pids = {match[0] for match in expected_matches}
    singletons = [
        (row["pid"], row["pid"], 1, None)
        for row in rows
        if row["pid"] not in matched_pids
    ]
    assert_same_rows(
        relisted_articles(bronze_frame(spark, rows)), expected_matches + singletons
    )


def test_matches_synthetic_relistings_and_rejects_hard_negatives(spark, sample_dir):
    products = current_rows(sample_dir)
    complete_rows = [
        row
        for row in products
        if row["title"] and norm(row["brand"]) and row["actual_price_num"]
    ]
    synthetic_rows = []
    for row in complete_rows:
        higher_price = row["actual_price_num"] * 1.05
        overrides = {"title": row["title"].upper(), "actual_price_num": higher_price}
        synthetic_rows.append({**row, **overrides, "pid": f"copy of {row['pid']}"})
        synthetic_rows.append(
            {**row, "title": row["title"] + " XL", "pid": f"decoy of {row['pid']}"}
        )
    articles_df = relisted_articles(bronze_frame(spark, products + synthetic_rows))
    article_by_pid = dict(articles_df.select("pid", "article_pid").collect())
    true_positives = sum(
        article_by_pid[row["pid"]] == article_by_pid[f"copy of {row['pid']}"]
        for row in complete_rows
    )
    assert true_positives >= 0.98 * len(complete_rows)
    assert not any(
        article_by_pid[row["pid"]] == article_by_pid[f"decoy of {row['pid']}"]
        for row in complete_rows
    )


def test_small_price_steps_do_not_chain_into_one_article(spark):
    prices = {f"P{step:02}": 500 * 1.03**step for step in range(80)}
    rows = [
        loaded(pid, 1, title="Tee", actual_price_num=price)
        for pid, price in prices.items()
    ]
    articles_df = relisted_articles(bronze_frame(spark, rows))
    clusters = group_members_by_label(
        articles_df.select("pid", "article_pid").collect()
    )
    assert clusters == {
        frozenset(list(prices)[start : start + 4]) for start in range(0, 80, 4)
    }


def test_precision_and_recall_on_reworded_and_mistyped_duplicates(spark, sample_dir):
    """Each duplicate and hard negative is generated by applying several perturbations to a product."""
    rng = random.Random(15)
    products = current_rows(sample_dir)
    word_counts = Counter(
        word for row in products for word in (row["title"] or "").lower().split()
    )
    variants_by_pid = {}
    for row in products[::3]:
        if row["title"] and norm(row["brand"]) and row["actual_price_num"]:
            words = [word for word in row["title"].split(" ") if word.lower() != "for"]
            frequent_words = [
                word
                for word in words
                if word_counts[word.lower()] >= 30 and len(word) > 5
            ]
            for word in frequent_words[:1] * (rng.random() < 0.5):
                pos = rng.randrange(1, len(word) - 1)
                letter = rng.choice("bcdfgjkmpqvwxz")
                words[words.index(word)] = word[:pos] + letter + word[pos:]
            words = rng.sample([*words, "with", "NEW"], len(words) + 2)
            price = row["actual_price_num"] * rng.uniform(0.95, 1.05)
            duplicate = {**row, "title": " ".join(words), "actual_price_num": price}
            negative_overrides = [
                {"actual_price_num": price * 1.3},
                {"title": f"{duplicate['title']} Pack of 12"},
            ]
            variants_by_pid[row["pid"]] = [
                {**duplicate, "pid": f"copy of {row['pid']}"},
                {
                    **duplicate,
                    **rng.choice(negative_overrides),
                    "pid": f"decoy of {row['pid']}",
                },
            ]
    articles_df = relisted_articles(
        bronze_frame(spark, sum(variants_by_pid.values(), products))
    )
    article_by_pid = dict(articles_df.select("pid", "article_pid").collect())
    true_positives, false_positives = (
        sum(
            article_by_pid[pid] == article_by_pid[f"{kind} of {pid}"]
            for pid in variants_by_pid
        )
        for kind in ("copy", "decoy")
    )
    assert true_positives >= 0.9 * len(variants_by_pid) and true_positives >= 0.99 * (
        true_positives + false_positives
    )


def test_corrects_typo_in_long_word(spark):
    word = "supercalifragilistic" * 5
    rows = [loaded(f"P{i}", 1, title=f"{word} {i}") for i in range(12)]
    articles_df = relisted_articles(
        bronze_frame(spark, [*rows, loaded("T", 1, title=f"x{word} 0")])
    )
    assert group_members_by_label(
        articles_df.select("pid", "article_pid").collect()
    ) == {frozenset({"P0", "T"})}


def test_matches_relistings_despite_typos_mojibake_and_promotional_text(spark):
    def make_product(pid, title, brand="Elite Wear"):
        return loaded(pid, 1, title=title, brand=brand)

    # Synthetic titles, some intentionally corrupted.
    baseline_rows = [
        make_product(f"P{i}", f"Striped Shirt AB100 {i}") for i in range(30)
    ]
    duplicates = [
        make_product("A", "Écru Striped Shirt AB100"),
        make_product("TYPO", "Écru Stripd Shirt AB100"),
        make_product("BRAND TYPO", "Écru Striped Shirt AB100", "Elitte Wear"),
        make_product("GARBLED", "Ã\x89cru Striped Shirt AB100"),
        make_product("SALES TALK", "NEW! Écru Striped Shirt AB100 (Sale)"),
    ]
    non_duplicates = [
        make_product("OTHER CODE", "Écru Striped Shirt AB101"),
        make_product("REAL WORD", "Écru Striped Skirt AB100"),
        make_product("REAL WORD TOO", "Plain Skirt", "Acme"),
    ]
    articles_df = relisted_articles(
        bronze_frame(spark, baseline_rows + duplicates + non_duplicates)
    )
    clusters = group_members_by_label(
        articles_df.select("pid", "article_pid").collect()
    )
    assert clusters == {frozenset(row["pid"] for row in duplicates)}


def test_each_current_product_belongs_to_exactly_one_article(spark, data_dir):
    results = queries.match_relisted_products(spark, data_dir).collect()
    assert sorted(row.pid for row in results) == sorted(
        row["pid"] for row in current_rows(data_dir)
    )
    pids_by_article = defaultdict(list)
    for row in results:
        pids_by_article[row.article_pid].append(row.pid)
    for row in results:
        pids = pids_by_article[row.article_pid]
        assert (row.article_pid, row.article_size) == (min(pids), len(pids))
