"""Learned scores on held-out rows, chat templates and web pages; all texts are made up for the tests."""

import math
import random

from thermoflow.llm.chat_format import format_chats, marked_turns, read_back, render
from thermoflow.llm.context_tree import score_texts
from thermoflow.llm.site_text import main_text, with_paths
from thermoflow.llm.toxicity import score_toxicity


def test_context_tree_learns_and_adds_up(spark):
    pick = random.Random(2)
    rows = [(k, " ".join(pick.choices(["abcab", "Cabba", "bacca"], k=30))) for k in range(80)] + [(80, None), (81, ""), (82, "zzz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.row.doc_id: r for r in score_texts(docs, "doc_id < 60").collect()}
    assert len(found) == len(rows)
    assert all(-found[k].score * math.log2(10) / found[k].bytes < 1 for k in range(60, 80))  # under one bit a byte
    assert found[80].score == found[81].score and found[80].n_tokens == 1 and found[82].n_known == 1
    total, distinct = 60 * 31, 4
    counts = {w: sum(t.lower().split().count(w) for _, t in rows[:60]) for w in ("abcab", "cabba", "bacca")}
    expected = sum(math.log10((c + 1) / (total + distinct + 1)) for c in [*(counts[w] for w in rows[70][1].lower().split()), 60])
    assert abs(found[70].base_score - expected) < 1e-6 and found[70].train_tokens == total
    assert score_texts(docs.limit(0), "true").count() == 0


def test_context_stays_deep_beside_many_runs(spark):
    """Only the fifth byte back tells what follows; millions of random runs are scored beside it."""
    pick = random.Random(4)
    rows = [(k, "".join(pick.choice(["a....x", "b....y"]) for _ in range(200))) for k in range(40)]
    noise = spark.range(1000, 1110).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 1400), k -> base64(unhex(sha2(concat(id, '-', k), 256)))), '') AS text")
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(noise)
    found = {r.doc_id: r for r in score_texts(docs, "doc_id < 30").select("row.doc_id", "score", "bytes").collect()}
    assert len(found) == 150
    assert all(-found[k].score * math.log2(10) / found[k].bytes < 0.2 for k in range(30, 40))  # one bit for each six bytes


def test_toxicity_on_held_out_rows(spark):
    """Invented insults stand for toxic words."""
    pick = random.Random(3)
    def text(toxic):
        words = [f"plain{pick.randint(0, 200)}" for _ in range(50)]
        return " ".join([*words, *(pick.choices(["grubble", "snorfle"], k=4) if toxic else [])])
    rows = [(k, text(k % 5 == 0)) for k in range(500)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int")
    found = {r.row.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert all((found[k] >= 0.5) == (k % 5 == 0) for k in range(300, 502) if k != 500)


def test_chat_round_trip(spark):
    rows = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "a\n</turn>\n### user: b\\"), (2, 0, None, None), (2, 0, None, None),
            *((3, k, "assistant" if k % 2 else "user", f"turn {k} <#>") for k in range(200))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in read_back(format_chats(turns)).collect()}
    assert [tuple(t) for t in found[1].turns] == [r[2:] for r in rows[:2]] and found[1].loss_text == rows[1][3]
    assert [tuple(t) for t in found[2].turns] == [("", ""), ("", "")]
    assert found[3].loss_text == "".join(r[3] for r in rows[4:] if r[2] == "assistant")
    assert format_chats(turns.limit(0)).count() == 0


def test_template_that_rewrites_history():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert render(lambda t: marked_turns(t[-1:]), turns)[2]
    assert not render(marked_turns, turns)[2]


def test_text_spans_where_a_turn_depends_on_all_before():
    """Made-up turns; one template numbers them, the other insists on a user's turn first."""
    def numbered(turns):
        return "".join(f"{k}. {role}: {text}\n" for k, (role, text) in enumerate(turns, 1))

    def strict(turns):
        if turns and turns[0][0] != "user":
            raise ValueError("the user speaks first")
        return marked_turns(turns)

    for many in (12, 150):
        turns = [("assistant" if k % 2 else "user", f"text {k}") for k in range(many)]
        for template in (numbered, strict):
            whole, spans, rewrites = render(template, turns)
            assert not rewrites and [whole[s[3]:s[4]] for s in spans] == [t for _, t in turns]


def test_main_text(spark):
    frame = "<nav>menu</nav><div><p>same on all pages</p></div>{}<aside>side</aside><form>f</form><script>x='</p>'</script>"
    html = lambda k: frame.format(f"<section><h1>T{k}</h1><p>A &amp; b{k}\n  c<br>d<p>e{k}</section>")
    rows = [(k, f"http://site.example/{k}", html(k)) for k in range(8)]
    rows += [(8, None, None), (9, "x", ""), (10, "http://other.example", "<div>out</div><article><h1>H</h1><p>in<div class=comments>no</div></article><foot")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.row.page_id: r.text for r in main_text(pages).collect()}
    assert [found[k] for k in range(8)] == [f"T{k}\n\nA & b{k} c d\n\ne{k}" for k in range(8)]
    assert (found[8], found[9], found[10]) == ("", "", "H\n\nin")
    assert main_text(pages.limit(0)).count() == 0


def test_style_tree_overrules_markup(spark):
    """Frames without a telling name go, articles in a branch named like a frame stay; both only by the tree."""
    def html(k):
        menu = "".join(f"<li><a href=/{w}>{w}{k % 3}</a></li>" for w in ("home", "news", "about"))
        body = "".join(f"<{tag}>{' '.join(f'w{k}x{i}' for i in range(n))}</{tag}>" for tag, n in (("h2", 2 + k % 7), ("p", 3 + k * k), ("blockquote", 1 + 5 * (k % 5))))
        return f"<div class=x1><ul>{menu}</ul></div><nav>{k} menu</nav><div class='layout sidebar'>{body}</div><div>Legal text of the site</div>"

    pages = spark.createDataFrame([(k, f"http://site.example/{k}", html(k)) for k in range(40)], "page_id long, url string, html string")
    blocks = lambda k: [" ".join(f"w{k}x{i}" for i in range(n)) for n in (2 + k % 7, 3 + k * k, 1 + 5 * (k % 5))]
    found = {r.row.page_id: r.text for r in main_text(pages).collect()}
    assert found == {k: "\n\n".join(blocks(k)) for k in range(40)}
    alone = {r.row.page_id: r.text for r in main_text(pages, least_pages=1000).collect()}
    assert alone == {k: f"home{k % 3}\n\nnews{k % 3}\n\nabout{k % 3}\n\nLegal text of the site" for k in range(40)}


def test_page_markup(spark):
    """Odd markup on hosts with one page each, repeated rows, and columns with the names that the operator uses itself."""
    cases = {
        "<article><header><h1>Head</h1></header><p>text</article><header>site</header>": "Head\n\ntext",
        "<article><p>one <span class='ad'>buy <b>now</b></span>two</p></article>": "one two",
        "<article><p>one <span class=ad>never ended<p>two</article>": "one\n\ntwo",
        "<main><h1>Head</h1></main><div>the longer article text</div>": "Head\n\nthe longer article text",
        "<article>" + "<p>" + "long " * 300_000 + "</article>": ("long " * 300_000).strip(),
    }
    rows = [(html, f"http://h{k}.example", "x", 1) for k, html in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "html string, url string, text string, paths int")
    found = main_text(pages).collect()
    assert len(found) == 2 * len(cases) and all(r.text == cases[r.row.html] for r in found)


def test_paths_of_hosts_dealt_over_groups(spark):
    pages = spark.range(300).selectExpr("id", "concat('http://', if(id % 3 = 0, 'large', cast(id AS string)), '.example/') AS url")
    found = spark.createDataFrame([("large.example", ["/a", "/b"]), ("7.example", ["/c"])], "host string, paths array<string>")
    for most_bytes in (0, 1000):
        rows = with_paths(pages, "url", found, most_bytes).collect()
        assert sorted((r.page.id, r.paths) for r in rows) == [(k, ["/a", "/b"] if k % 3 == 0 else ["/c"] if k == 7 else None) for k in range(300)]
