"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, html_text, language, packing, ppm, quality_rules, set_join, substring_dedup, token_counts, url_filter

KIND = "doc_id long, text string, bucket string"  # an extra column whose name the operators use themselves


@pytest.fixture(scope="module")
def docs():
    """Texts with shared passages, copies, near copies, and odd rows: null, empty, blank, repeated, very long."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "A b"]
    passage = pick.choices(words, k=30)
    rows = []
    for i in range(60):
        text = pick.choices(words, k=pick.randint(1, 120))
        if i % 3 == 0:
            text = text[:40] + passage[pick.randint(0, 12) :] + text[40:]
        rows.append((i, " ".join(text)))
    base = pick.choices(words, k=150)
    for i in range(100, 130):
        edited = list(base)
        for _ in range(pick.randint(0, 6)):
            edited[pick.randrange(150)] = pick.choice(words)
        rows.append((i, " \n".join(edited) if i % 2 else " ".join(edited).upper()))
    rows += [(200, None), (201, ""), (202, " \t\n "), (203, rows[5][1]), (204, rows[5][1]), (204, rows[5][1]), (205, " ".join(pick.choices(words, k=20_000)))]
    return [(i, text, "x") for i, text in rows]


def lowered(text):
    return (text or "").encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))).split()


def test_repeated_passages_are_cut_after_their_first_document(spark, docs):
    words = [(i, (text or "").encode().split()) for i, text, _ in docs]
    first = {}
    for i, w in words:
        for j in range(len(w) - 12):
            first[tuple(w[j : j + 13])] = min(i, first.get(tuple(w[j : j + 13]), i))
    expected = []
    for i, w in words:
        gone = [False] * len(w)
        for j in range(len(w) - 12):
            if first[tuple(w[j : j + 13])] < i:
                gone[j : j + 13] = [True] * 13
        expected.append((i, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone, strict=True) if not g).decode()))
    found = substring_dedup.remove_repeats(spark.createDataFrame(docs, KIND)).drop("text_hash")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(x[2] for x in expected)


@pytest.mark.parametrize("block", [1000, 7])
def test_similar_documents_share_a_component(spark, docs, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK", block)  # small blocks: groups are compared in parts
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := lowered(text)) else set() for i, text, _ in docs}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_sets(spark.createDataFrame(docs, KIND)).collect()}
    assert {i: n for i, (n, _) in found.items()} == {i: len(s) for i, s in sets.items()}
    for a in sets:
        for b in sets:
            if (both := len(sets[a] & sets[b])) and 100 * both >= 75 * len(sets[a] | sets[b]):
                assert found[a][1] == found[b][1]
    groups = defaultdict(set)
    for i, (_, c) in found.items():
        groups[c].add(i)
    for c, members in groups.items():  # every group hangs together and is named for its smallest id
        reached, todo = {c}, [c]
        while todo:
            a = todo.pop()
            new = {b for b in members - reached if (both := len(sets[a] & sets[b])) and 100 * both >= 75 * len(sets[a] | sets[b])}
            reached |= new
            todo += new
        assert reached == members and c == min(members)


@pytest.mark.parametrize("kinds", [1, 3])
def test_a_large_group_of_near_copies_is_spread_over_tasks(spark, monkeypatch, kinds):
    """Made-up texts share a passage; those of a kind are near copies. No task gets more than a few blocks of them."""
    monkeypatch.setattr(set_join, "BLOCK", 20)
    grouped, frame = [], type(spark.range(0))
    monkeypatch.setattr(frame, "groupBy", lambda self, *by, f=frame.groupBy: (grouped.append(self) if by == ("lot",) else None, f(self, *by))[1])
    common = " ".join(f"c{i}" for i in range(30))
    rows = [(i, f"{common} " + " ".join(f"k{i % kinds}w{j}" for j in range(70)) + f" own{i}", "") for i in range(400)]
    found = {r.doc_id: r.component_id for r in set_join.similar_sets(spark.createDataFrame(rows, KIND)).collect()}
    assert found == {i: i % kinds for i in range(400)}
    lots = [r["count"] for dealt in list(grouped) for r in dealt.groupBy("lot").count().collect()]
    assert max(lots) <= 200
    assert kinds > 1 or sum(lots) <= 2 * len(rows)  # near copies of one text don't meet pair by pair


def test_benchmark_windows_are_found(spark):
    pick = random.Random(5)
    docs = [(i, " ".join(pick.choices("abc", k=pick.randint(0, 40))), "") for i in range(80)] + [(99, None, "")]
    items = [(i, "-".join(pick.choices("ABC", k=pick.randint(1, 9)))) for i in range(8)] + [(9, None), (10, "a b, a b c-c c b a b a b c c c")]
    words = lambda text: (text or "").lower().replace("-", " ").replace(",", " ").split()
    owners = defaultdict(set)
    for item, text in items:
        w = words(text)
        for j in range(len(w) - min(6, len(w)) + 1 if w else 0):
            owners[tuple(w[j : j + 6])].add(str(item))
    expected = []
    for i, text, _ in docs:
        w, found = words(text), set()
        hit = [False] * len(w)
        for j in range(len(w)):
            for size in range(1, 7):
                if j + size <= len(w) and (names := owners.get(tuple(w[j : j + size]))):
                    hit[j : j + size] = [True] * size
                    found |= names
        expected.append((i, len(w), sum(hit), sorted(found)))
    result = decontamination.find_items(spark.createDataFrame(docs, KIND), spark.createDataFrame(items, "item_id long, text string"), 6)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in result.collect()) == sorted(expected)


def test_byte_model_equals_a_plain_trie(spark):
    texts = ["the cat sat on the mat", "the hat", "cat hat mat é", "", "xyz the", "The cat the cat", "a" * 50, "bananas and ananas", None]
    held = lambda i: i % 3 == 1
    counts = defaultdict(Counter)
    for i, text in enumerate(texts):
        data = b"\0" * 4 + (text or "").encode()
        for at in range(4, len(data) if not held(i) else 0):
            for order in range(1, 5):
                counts[data[at - order : at]][data[at]] += 1
    expected = []
    for text in texts:
        data, total = b"\0" * 4 + (text or "").encode(), 0.0
        for at in range(4, len(data)):
            excluded = set()
            for order in range(4, 0, -1):
                left = {s: n for s, n in counts.get(data[at - order : at], {}).items() if s not in excluded}
                mass = sum(left.values()) + len(left)
                if data[at] in left:
                    total += math.log10(left[data[at]] / mass)
                    break
                total += math.log10(len(left) / mass) if left else 0
                excluded |= set(left)
            else:
                total -= math.log10(256 - len(excluded))
        expected.append(total)
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], KIND)
    scored = {r.doc_id: r for r in ppm.score_texts(rows, F.col("doc_id") % 3 == 1).collect()}
    assert [scored[i].score for i in range(len(texts))] == pytest.approx(expected)
    assert scored[0].n_tokens == 7 and scored[8].n_tokens == 1


def test_packed_ids_give_back_the_texts(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = [(i, text, b) for i, text, b in docs if i != 204] + [(300, "a <|endoftext|> b", "")]
    packed = packing.pack(packing.token_pieces(spark.createDataFrame(rows, KIND), packing.default_tokenizer(), 256), 256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        ids = []
        for _, start, part in sorted(pieces[i]):
            assert start == len(ids)
            ids += part
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        assert sum(n for _, n in parts) <= 256
        assert all(at == sum(n for o, n in parts if o < at) for at, _ in parts)
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 256 + 1


def test_chunked_counts_equal_whole_counts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(1)
    texts = ["", "a" * 3000, " " * 2000, "ab " * 900, ("x" * 700 + " ") * 5, "  a   b\n\n c" * 200, "é ▁ü " * 300, "ab" * 2000 + " cd" * 40]
    texts.append(" ".join("".join(pick.choices("abcdeé.", k=pick.randint(1, 12))) for _ in range(900)))
    for chunk, overlap in ((500, 20), (64, 4), (1000, 100)):
        tokenizer = token_counts.ChunkedTokenizer(path, chunk, overlap)
        assert tokenizer.counts([*texts, None]) == [*map(len, tokenizer.model.encode(texts)), 0]


def test_languages_of_held_out_texts(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total
    odd = spark.createDataFrame([(1, None, ""), (2, "12 -- 3", ""), (3, "the house", "")], KIND)
    assert [r.lang_pred for r in language.identify(odd, {"en": " the house "}).orderBy("doc_id").collect()] == ["und", "und", "en"]


def test_line_rules(spark, docs):
    pick = random.Random(2)
    made_up = lambda n: ["".join(pick.choices("abdeilnorst", k=pick.randint(2, 9))) for _ in range(n)]
    prose = "\n".join(" ".join(made_up(12)).capitalize() + "." for _ in range(9))
    junk = "\n".join(" | ".join(made_up(6)) for _ in range(20))
    rows = [*docs, (400, prose, ""), (401, junk, ""), (402, f"{prose}\n{prose}", "")]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, KIND)).collect()}
    for i, text, _ in rows:
        w = [x.decode() for x in (text or "").encode().split()]
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {k for j in range(len(w) - 2) if runs[tuple(w[j : j + 3])] > 1 for k in range(j, j + 3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
    assert found[400].kept and not found[401].kept and not found[401].base_failed and found[402].base_failed


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav>
        <article><h1>Head &amp; line</h1><p><b>One,
        two.<br><p>Three.</article><div class="ad">Buy, buy, buy!</div><div id="comments"><p>Me too.</p></div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Head & line\nOne, two.\nThree."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("<div><p>Plain text, no frame.</p></div>") == "Plain text, no frame."


def test_menus_and_punctuation_are_not_prose(spark):
    """Made-up menus without ``|``, one or two words a line or as paths, and lines of mere punctuation."""
    names = [f"{a}{b}" for a in ("Ho", "Sho", "Ne", "Ca", "Pro", "Ta", "Li", "Mo") for b in ("me", "ps", "ws", "rds", "ducts", "bles", "sts", "re")]
    pick = random.Random(4)
    sentences = [" ".join(pick.choices(names, k=9)) + "." for _ in range(40)]
    prose = "\n".join(["A heading", *sentences[:20], "Another heading", *sentences[20:]])
    rows = [
        (1, "\n".join(names), ""), (2, "\n".join(f"{a} {b}" for a, b in zip(names, names[::-1], strict=True)), ""),
        *[(3 + k, "\n".join(f" {sign} ".join(names[i : i + 3]) for i in range(0, 62, 2)), "") for k, sign in enumerate("/>·")],
        (6, "\n".join(f"!!!!! ..... {name[0]} ?????" for name in names), ""), (7, prose, ""),
    ]
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, KIND)).collect()}
    assert [found[i].kept_share for i in range(1, 8)] == [0, 0, 0, 0, 0, 0, 1]
    assert found[7].kept and not found[1].base_failed and not found[1].kept


def test_cleaned_texts_hold_just_the_prose(spark):
    rows = [(1, "One line of prose.\n\nHome / Shop / Shoes\nAnother line, also prose.", ""), (2, None, "")]
    assert [r.cleaned for r in quality_rules.judge(spark.createDataFrame(rows, KIND)).orderBy("doc_id").collect()] == ["One line of prose.\nAnother line, also prose.", ""]


def test_path_scores_choose_the_content_also_beside_marked_articles():
    """Teasers in ``article`` elements don't displace a longer text without such a mark."""
    text = "<p>A long story, told in full, with all it needs.</p>" * 30
    assert html_text.main_text(f"<body><div>{text}</div><section><article>Buy this.</article></section></body>").count("story") == 30
    assert "Buy" not in html_text.main_text(f"<body><div>{text}</div><section><article>Buy this.</article></section></body>")


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="content with-comments"', 'div class="elementor-widget"', "form"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_names_of_wrappers_do_not_hide_the_article(wrapper, inner):
    page = f"""<body><nav>Menu</nav><{wrapper}><{inner}><h1>Title</h1>{"<p>One, two.</p>" * 9}</{inner}><div class="comments">Me too.</div></{wrapper.split()[0]}></body>"""
    assert html_text.main_text(page) == "\n".join(["Title", *["One, two."] * 9])


def test_short_parts_of_a_long_article_stay():
    parts = "<ul><li>first</li><li>second</li></ul><blockquote><p>Said so.</p></blockquote><table><tr><td>cell</td></tr></table>"
    page = f"""<body><div class="menu">Menu</div><div><h1>Title</h1>{"<p>Some long words, and more of them.</p>" * 200}{parts}</div></body>"""
    assert html_text.main_text(page).split("\n")[::201] == ["Title", "first"] and html_text.main_text(page).endswith("first\nsecond\nSaid so.\ncell")


def test_url_rules(spark):
    urls = ["http://Example.com/en/1?x=1", "https://www.example.com/en/", "ftp://a.net/es/#top", "x.net/es/", None, "http://b.com", "://net/fr/"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = [tuple(r)[1:5] for r in url_filter.judge_urls(rows).orderBy("page_id").collect()]
    assert [x[:3] for x in found] == [
        ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"), ("a.net", "/es/", "net/es/"),
        ("", "", None), ("", "", None), ("b.com", "", None), ("net", "/fr/", "net/fr/"),
    ]
    assert [x[3] for x in found[:3]] == ["block", "allow", "block"] and {x[3] for x in found} <= {"allow", "block"}


def test_a_frequent_url_does_not_fill_the_sample(spark):
    urls = [f"http://a{i}.{end}" for i in range(30) for end in ("com/", "net/es/")] + ["http://b.org/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    first = rows.where("url not like '%org/'").orderBy(F.xxhash64("url")).limit(1)
    judged = url_filter.judge_urls(rows.union(first.crossJoin(spark.range(100)).drop("id")), sample=40)
    assert "risk" in judged.columns and judged.count() == len(urls) + 100  # trees were fitted


def test_empty_tables(spark):
    empty, pages = spark.createDataFrame([], KIND), spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        substring_dedup.remove_repeats(empty), set_join.similar_sets(empty), decontamination.find_items(empty, items), quality_rules.judge(empty),
        ppm.score_texts(empty, F.lit(False)), packing.pack(packing.token_pieces(empty, packing.default_tokenizer())),
        language.identify(empty, {}), html_text.extract_text(pages), url_filter.judge_urls(pages),
    ):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    groups = set_join.similar_sets(docs).select("component_id").distinct().count()
    assert 0.95 * groups <= packed.select("doc_id").distinct().count() <= groups


def test_language_sample_holds_every_word_of_the_chosen_texts(spark):
    rows = [(i, f"{lang}{i} " + " ".join(f"{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(600)), lang) for i in range(20) for lang in ("x", "y")]
    rows += [(1, None, "x"), (2, "12 34", "z"), (3, "text", None), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    texts = {language.letters_of(t.split()[0]): t for _, t, lang in rows[:40]}
    assert set(language.learn(docs, 50)) == {"x", "y"}
    whole = {language.letters_of(w) for _, t, lang in rows[:40] if lang == "x" for w in t.split()}
    assert set(language.learn(docs, 50)["x"].split()) == whole and len(texts) == 2
    assert len(language.learn(docs, 3)["y"].split()) == 3 * 600 + 1


def test_reader_comments_are_never_the_article():
    remarks = "<p>Well, I think, really, this is so good.</p>" * 50
    article = "<p>Short news. It is here.</p>"
    for page in (
        f"<div>{article}</div><div class='comments'>{remarks}</div>",
        f"<article>{article}</article><section id='disqus_thread'>{remarks}</section>",
        f"<article>{article}<div id='comments'><ol class='comment-list'><li><article class='comment-body'>{remarks}</article></ol></div></article>",
        f"<div class='post with-comments'><h1></h1>{article}<div class='user-replies'>{remarks}</div></div>",
    ):
        assert html_text.main_text(f"<body>{page}</body>") == "Short news. It is here."
    assert html_text.main_text(f"<div class='comments'>{remarks}</div>") == ""
    assert html_text.main_text(f"<div class='discussion'><h1>On tea</h1>{article}</div>") == "On tea\nShort news. It is here."


def test_deeply_nested_pages_take_time_in_proportion():
    start = time.perf_counter()
    assert html_text.main_text("<div>some text, more" * 10_000).count("\n") == 9_999
    assert time.perf_counter() - start < 5


def test_pipeline_drops_only_near_copies(spark, sf001):
    import corpus_pipeline

    one, two, three = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(7, one + " end"), (7, two), (5, one), (9, three), (9, three), (None, two + " end"), (None, "alone"), (11, None), (12, ""), (13, "")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, _key string, component_id int")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted([(7, two), (5, one), (9, three), (None, "alone"), (11, None), (12, ""), (13, "")], key=repr)
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), sf001).count() == 0
