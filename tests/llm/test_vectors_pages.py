import numpy as np

from tidemark.llm.html_text import extract_text, fit_costs, main_text, minimum_cut, read_page
from tidemark.llm.vectors import near_duplicate_vectors, passes_needed


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 16))
    rows = [v.tolist() for v in base]
    for i in range(0, 60, 3):
        rows += [(base[i] + 0.12 * rng.standard_normal(16)).tolist() for _ in range(i % 4 + 1)]
    rows += [(base[5] + 0.05 * rng.standard_normal(16)).tolist() for _ in range(700)]     # a group of two blocks
    rows += [(base[5] + 0.3 * rng.standard_normal(16)).tolist() for _ in range(600)]      # and its outskirts
    rows += [rows[9]] * 40 + [rows[300]] * 3 + [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], [1.0, 2.0]]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(
        [(i, v, "x") for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, node string")).collect()}
    assert len(got) == len(rows)
    n = len(rows) - 7
    unit = np.array(rows[:n])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(n)
    for _ in range(50):
        label = np.array([label[linked[i]].min() for i in range(n)])
    assert [got[i].n_links for i in range(n)] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(n)] == label.tolist()
    assert [(got[i].n_links, got[i].component_id - i) for i in range(n, n + 5)] == [(0, 0)] * 5
    assert [(got[i].n_links, got[i].component_id) for i in (n + 5, n + 6)] == [(1, n + 5)] * 2


def test_isolated_pairs_are_found_in_large_tables(spark):
    rng = np.random.default_rng(6)
    one, other = rng.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(1)[:, None] * one
    other /= np.linalg.norm(other, axis=1)[:, None]
    pairs = np.concatenate([one, 0.801 * one + np.sqrt(1 - 0.801 ** 2) * other])
    # One neighbour and a wide angle ask as much of 4,000 vectors as the defaults do of a very large table.
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(pairs.tolist())), "vec_id bigint, embedding array<double>"),
                                   threshold=0.8, neighbours=1)
    assert found.where("n_links > 0").count() >= 0.97 * len(pairs)
    needed = [passes_needed(10 ** n, 0.95) for n in (3, 6, 7, 8, 9)]
    assert needed == sorted(needed) and needed[0] == 16 and needed[-1] > 50


PAGE = """<!DOCTYPE html><title>No</title><style>p{}</style><script>var t="</p>";</script><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Home</a><li><a href='/b>'>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Tea &amp; cake</h1><p><b>First</b> paragraph,<br>with   a break and a few more words in it.<p>Short.
<div class="ad">Buy now, this is a long advert with many words in it for you.</div><p>Last &lt;one&gt;, ends here.</article>
<section id="comments"><p>I liked this article a lot, thank you for all the work on it.</p></section>
<form>Name <input name=n></form><footer>&copy; someone</footer>"""


def test_main_text_of_pages(spark):
    want = "Tea & cake\nFirst paragraph, with a break and a few more words in it.\nShort.\nLast <one>, ends here."
    assert main_text(PAGE) == want
    rows = [(1, PAGE, "u", 4), (2, None, None, 5), (3, "", "u", 6), (4, "<p>" + "word " * 100_000, "u", 7), (1, PAGE, "u", 4),
            (5, "<nav>" * 300 + "<a>x</a>", "u", 8), (6, "a < b <p <!-- never closed", "u", 9)]
    got = extract_text(spark.createDataFrame(rows, "page_id int, html string, url string, text int")).collect()
    assert len(got) == 7 and [r.text for r in got if r.page_id in (1, 2, 3, 5)] == [want, "", "", want, ""]
    assert [len(r.text) for r in got if r.page_id == 4] == [499_999]


def test_a_wrapper_named_like_boilerplate_keeps_its_article():
    prose = "It rained all day long, and nobody in the village left the house before the evening came at last."
    rest = '<div class="sidebar"><p>Some words about the author of this site.</div><footer>&copy; someone</footer>'
    for name in ("content has-sidebar", "no-sidebar", "with-comments", "search-result"):
        assert main_text(f'<div class="{name}"><h1>Rain</h1><p>{prose}<p>{prose}</div>{rest}') == f"Rain\n{prose}\n{prose}", name
    for name in ("search", "sidebar-layout", "comments-open"):
        page = f'<div class="{name}"><nav><a href="/">Home</a></nav><article><p>{prose}<p>{prose}</article>{rest}</div>'
        assert main_text(page) == f"{prose}\n{prose}", name
    teaser = f'<div class="related"><article><p>{prose}</article></div>'
    assert main_text(f"<main><p>{prose}<p>{prose}</main>{teaser}") == f"{prose}\n{prose}"


PROSE = "It rained all day long, and nobody in the village left the house before the evening came at last."


def test_pages_whose_names_say_nothing_keep_their_article():
    menu = "".join(f'<div class="x{i}"><a href="/{i}">Page {i}</a></div>' for i in range(8))
    page = f'<div class="q1">{menu}</div><div class="q2"><h1>Rain</h1><p>{PROSE}<p>{PROSE}</div><div class="q3">{menu}</div>'
    assert main_text(page) == f"Rain\n{PROSE}\n{PROSE}"


def test_costs_are_learnt_from_blocks_that_tags_settle(spark):
    # Made-up sites that publish verse, and whose footers are long sentences.
    verse, terms = "<div>the rain</div><div>on the roof</div><div>all night</div>", f"<div>{PROSE}</div>" * 3
    pages = spark.createDataFrame([(i, f"<article>{verse}</article><footer>{terms}</footer>") for i in range(400)] + [(0, None)],
                                  "page_id int, html string")
    unnamed = f"<section>{verse}</section><section>{terms}</section>"
    assert main_text(unnamed) == "\n".join([PROSE] * 3)
    assert main_text(unnamed, fit_costs(pages)) == "the rain\non the roof\nall night"
    assert fit_costs(pages, fit_pages=10 ** 6) == fit_costs(pages.repartition(7))


def test_deep_pages_keep_one_parent_per_element():
    deep = read_page("<div>x " * 50_000 + "<nav>" + "<b>y</i></q>" * 1000)
    assert len(deep.blocks) == 50_001 and len(deep.parent) == 50_002 and deep.depth[-1] == 50_001
    assert deep.blocks[-1].settled == -1 and deep.blocks[0].settled == 0


def test_minimum_cut_equals_the_best_labelling():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        gain = rng.normal(size=n).round(2).tolist()
        edges = [(i, j, float(rng.random().__round__(2))) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5]

        def cost(kept):
            return (sum(-g if k else g for g, k in zip(gain, kept)) / 2 + sum(abs(g) for g in gain) / 2
                    + sum(w for a, b, w in edges if kept[a] != kept[b]))

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert abs(cost(minimum_cut(gain, edges)) - best) < 1e-9
