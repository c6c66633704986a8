"""Each text operator against a brute-force version, on small tables with odd rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from wxspark.llm import bpe, exact_copies, main_text, near_copies, near_vectors, packing, repeated_words, suffixes, toxicity, urls

WHITE = b" \t\n\x0b\x0c\r"
COLUMNS = "doc_id long, text string, row string, node string, size int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, blanks, nulls, repeated rows and ids, one long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(80), text(45)
    texts = [base, base.replace(" ", "\n"), base + " ", base.upper(), base + " end", text(30) + " " + passage + " " + text(20)]
    texts += [passage + " " + text(50), text(60), "", None, " \t\n", "one", "One", "a b", "x " * 300, "ab" * 400, text(4000)]
    own = list(enumerate(texts))
    return own + [own[5], own[8], (3, text(40)), (None, base), (None, None), (None, "lonely text here")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows, with more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "n", 1) for i, t in rows], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def key(x):
    return tuple((v is None, str(v)) for v in x)


def test_exact_copies(docs, rows, nothing):
    groups = defaultdict(list)
    for i, t in rows:
        groups[(t or "").encode().translate(None, WHITE)].append((-len(t or ""), i is None, i or 0))
    expected = []
    for data, own in groups.items():
        _, missing, keep = min(own)
        expected += [(None if m else i, None if missing else keep, len(own), hashlib.sha256(data).hexdigest()) for _, m, i in own]
    for block in (exact_copies.BLOCK, 50):
        got = exact_copies.exact_copies(docs, block=block).collect()
        assert sorted(map(key, expected)) == sorted(key((x.doc_id, x.keep_id, x.group_size, x.text_sha256)) for x in got)
        assert sum(x.kept for x in got) == len(groups)
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_copies.exact_copies(nothing).count() == 0


def test_texts_with_one_fingerprint_are_told_apart(docs, monkeypatch):
    """All fingerprints are made equal here, so only the comparison separates texts of one size."""
    whole = exact_copies.fingerprints
    monkeypatch.setattr(exact_copies, "fingerprints", lambda *x: whole(*x).withColumn("print", exact_copies.F.lit(0).cast("long")))
    got = exact_copies.exact_copies(docs).collect()
    assert sum(x.kept for x in got) == len({x.text_sha256 for x in got})


def test_near_copies(docs, rows, nothing, monkeypatch):
    def shingles(text, n):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()

    # With little room and hardly any anchors, most links lie between tiles.
    for length, percent, room, anchors in ((3, 90, near_copies.ROOM, near_copies.ANCHORS), (5, 80, 700, 1e-6)):
        monkeypatch.setattr(near_copies, "ANCHORS", anchors)
        sets = [shingles(t, length) for _, t in rows]
        group = list(range(len(rows)))
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group = [group[b] if g == group[a] else g for g in group]
        ids = defaultdict(list)
        for g, (i, _) in zip(group, rows, strict=True):
            ids[g].append(i)
        smallest = {g: min((i for i in own if i is not None), default=None) for g, own in ids.items()}
        expected = sorted(key((i, len(s), smallest[g])) for (i, _), s, g in zip(rows, sets, group, strict=True))
        got = near_copies.near_copy_groups(docs, length=length, percent=percent, room=room)
        assert sorted(key((x.doc_id, x.n_shingles, x.component_id)) for x in got.collect()) == expected
    assert near_copies.near_copy_groups(nothing).count() == 0


def covered(items, counts, length):
    gone = np.zeros(len(items), bool)
    for i in range(len(items) - length + 1):
        if counts[tuple(items[i : i + length])] > 1:
            gone[i : i + length] = True
    return gone


def test_repeated_words(docs, rows, nothing):
    words = [(t or "").encode().split() for _, t in rows]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (i, _), own in zip(rows, words, strict=True):
        gone = covered(own, counts, 35)
        left = b" ".join(x for x, g in zip(own, gone, strict=True) if not g)
        expected.append(key((i, len(own), int(gone.sum()), hashlib.sha256(left).hexdigest())))
    got = repeated_words.remove_repeated_words(docs, digest=True).collect()
    assert sorted(key((x.row.doc_id, x.n_words, x.n_removed, x.kept_sha256)) for x in got) == sorted(expected)
    cut = repeated_words.remove_repeated_words(docs).select("row.*", "n_removed")
    assert cut.columns == [*docs.columns, "n_removed"]
    left = sorted(key((x.doc_id, 0, x.n_removed, hashlib.sha256(b" ".join((x.text or "").encode().split())).hexdigest())) for x in cut.collect())
    assert left == sorted((a, key((0,))[0], c, d) for a, _, c, d in expected)
    assert repeated_words.remove_repeated_words(nothing).count() == 0


def test_repeated_bytes(docs, rows, nothing):
    data = [(t or "").encode() for _, t in rows]
    counts = Counter(tuple(w[i : i + 200]) for w in data for i in range(len(w) - 199))
    expected = []
    for (i, _), own in zip(rows, data, strict=True):
        gone = covered(own, counts, 200)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append(key((i, len(own), int(gone.sum()), runs, np.frombuffer(own, np.uint8)[~gone].tobytes())))
    for pieces in (suffixes.SHARD_PIECES, 2):
        got = suffixes.remove_repeated_bytes(docs, shard_pieces=pieces).collect()
        assert sorted(key((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept))) for x in got) == sorted(expected)
    assert suffixes.remove_repeated_bytes(nothing).count() == 0


def test_packing(docs, rows, nothing):
    pieces = packing.pack(packing.token_pieces(docs, size=64), size=64, group_pieces=50).collect()
    by_text, by_sequence = defaultdict(int), defaultdict(list)
    for x in pieces:
        assert len(x.ids) == x.length <= 64 and (x.piece == 0 or x.length == 64)
        by_text[x.doc_id] += x.length
        by_sequence[x.sequence_id].append((x.offset, x.length))
    for own in by_sequence.values():
        assert [a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    encode = bpe.Bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    lengths = defaultdict(int)
    for i, t in rows:
        lengths[i] += len(encode(t or "")) + 1
    assert by_text == lengths
    assert packing.pack(packing.token_pieces(nothing)).count() == 0


def test_token_ids_are_those_of_the_tokenizer_file():
    """Made-up texts of letters, marks and white space of many kinds, with the name of a special token among them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encode = packing.Tokenizer.from_file(file), packing.worker_encoder(file)
    rng = random.Random(7)
    settled = [chr(i) for i in [*range(0x250), *range(0x2000, 0x2070)]]
    parts = [*" \n\t\r", "  ", "\n\n", "'s", "the", " The", "10", "日本", "é", "👍", "<|endoftext|>", "<|", "\u0378", "\U00031350"]
    given = ["".join(rng.choice(settled if rng.random() < 0.5 else parts) for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    for text in [*given, "".join(settled), " " * 50_000 + "x", "ab" * 5000, "word " * 20_000 + "日"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)[:200]


def test_bpe_is_what_the_library_gives(docs, rows, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    own = bpe.Bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(3)
    parts = ["a", "ab", "'s", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\0", "1", "²", "日本", "é", "👍", "the", " the", "!?"]
    for text in ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)] + ["ab" * 9000]:
        assert own.encode(text).tolist() == library.encode_ordinary(text)
    got = {x.decoded_sha256 for x in bpe.bpe_round_trip(docs).collect()}
    assert got == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows}
    assert bpe.bpe_round_trip(nothing).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((60, 16))
    near = vectors[:20] + 0.1 * rng.standard_normal((20, 16))
    own = [(i, x.tolist()) for i, x in enumerate([*vectors, *near, vectors[0], vectors[0] * 3])]
    odd = [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [None] * 16), (94, []), (95, [1.0, 2.0])]
    got = {x.vec_id: x for x in near_vectors.near_vector_groups(spark.createDataFrame(own + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([x for _, x in own])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(got[i].n_links for i in range(len(own))) >= 0.9 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(len(own)))
    assert got[80].component_id == got[81].component_id == 0 and got[0].kept and not got[80].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _ in odd)


def test_near_vectors_close_to_the_threshold(spark):
    """Pairs with cosines from 0.90 to 0.92 in 64 dimensions, of which at least nine in ten are to be found."""
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one, other = unit(rng.standard_normal((500, 64))), rng.standard_normal((500, 64))
    other = unit(other - (one * other).sum(1, keepdims=True) * one)
    cosine = rng.uniform(0.9001, 0.92, (500, 1))
    own = np.concatenate([one, cosine * one + (1 - cosine**2) ** 0.5 * other])
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(own)], "vec_id long, embedding array<double>")
    links = (own @ own.T >= 0.9).sum(1) - 1
    assert links.sum() == 1000
    got = {x.vec_id: x.n_links for x in near_vectors.near_vector_groups(table).collect()}
    assert all(got[i] <= links[i] for i in range(1000)) and sum(got.values()) >= 0.9 * links.sum()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    # Made-up words: some mark the texts labelled toxic.
    text = lambda bad: " ".join(rng.choice(["foul", "vile", "nastier"]) if bad and rng.random() < 0.1 else "w%d" % rng.randint(0, 300) for _ in range(60))
    own = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    model = toxicity.train(spark.createDataFrame(own[:800], "doc_id long, text string, toxic int"))
    test = spark.createDataFrame([*own[800:], (-1, None, 0), (-2, "", 0)], "doc_id long, text string, toxic int")
    got = {x.doc_id: x.score for x in toxicity.score_toxicity(test, model).collect()}
    assert sum((got[i] >= 0.3) == bool(y) for i, _, y in own[800:]) >= 390
    assert 0 <= got[-1] == got[-2] < 0.3
    none = toxicity.train(test.limit(0))
    assert max(x.score for x in toxicity.score_toxicity(test, none).collect()) < 0.3


def test_maximal_segments():
    found = toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert [(a, b) for a, b, _ in found] == [(0, 1), (2, 3), (4, 11)]


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block")]
    given = ["http://A.org/xy?q", "https://b.a.org/x#t", "http://aa.org/x", "http://a.org", "junk", None, "http://c.net/x"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    got = [tuple(x)[1:] for x in urls.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got[:4] == [("a.org", "/xy", "a.org/x", "block"), ("b.a.org", "/x", "a.org/x", "block"), ("aa.org", "/x", "org/", "allow"), ("a.org", "", None, got[3][3])]
    assert got[4][:3] == got[5][:3] == ("", "", None) and {x[3] for x in got} <= {"allow", "block"}


def test_main_texts(spark):
    page = "<html><body><div class='top'>Site <b>name</b></div><nav>Menu</nav>{}<footer>Foot</footer>"
    own = [(i, "http://a.org/%d" % i, page.format(f"<div><p>Text {i} &amp;  more<br>x<p>Next {i}</div>")) for i in range(8)]
    article = "<article><h1>A</h1><script>'</p>'</script><ul><li>b<li>c</ul><div id=comments>d</div></article>"
    own += [(8, "http://a.org/8", page.format(article)), (9, None, None), (10, "junk", "<p>un<closed")]
    got = {x.page_id: (x.text, x.n_chars) for x in main_text.main_texts(spark.createDataFrame(own, "page_id long, url string, html string")).collect()}
    assert got[3] == ("Text 3 & more x\nNext 3", 22)
    assert got[8][0] == "A\nb\nc" and got[9] == ("", 0) and got[10][0].startswith("un")


def page_texts(spark, pages):
    """Texts of (url, html), in their order."""
    own = spark.createDataFrame([(i, *x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    return [x.text for x in main_text.main_texts(own).orderBy("page_id").collect()]


def test_recurring_boxes_of_articles_are_template(spark):
    """Made-up pages: boxes with links recur within their articles; sentences, list items, headings and copied pages are text."""
    box = "<div>Our summer offer: <a href=/s>see it</a></div>"
    page = "<article><h2>Needs</h2><p>A sentence all share.</p><p>Text {0} is <a href=/x>here</a>.</p>{1}<ul><li><a href=/salt>Salt</a><li>Item {0}</ul><p><b>So it ends.</b></article>"
    own = [("http://a.org/%d" % i, page.format(i, box)) for i in range(6)]
    copies = [("http://a.org/c?%d" % i, f"<article><h1>One title</h1><p>A copied text.</p><p>And its end.</p><i>{i}</i></article>") for i in range(6)]
    other = [("http://b.org/", page.format(9, box))]
    got = page_texts(spark, own + copies + other)
    assert got[:6] == [f"Needs\nA sentence all share.\nText {i} is here.\nSalt\nItem {i}\nSo it ends." for i in range(6)]
    assert got[6:12] == [f"One title\nA copied text.\nAnd its end.\n{i}" for i in range(6)]
    assert "summer offer" in got[12]


def test_forms_notices_and_sidebars_of_articles_go(spark):
    """Made-up pages with what isn't text between the paragraphs, different on each."""
    between = "<form action=/s>Mail {0}<input></form><div class=notice>We use {0} cookies</div><section id=sidebar>More on {0}</section>"
    page = "<article><p>The first paragraph of {0}.</p>" + between + "<p>And the second, a longer one, on what {0} did and what came of it.</p></article>"
    got = page_texts(spark, [("http://a.org/", page.format(x)) for x in ("this", "that")])
    assert got == [f"The first paragraph of {x}.\nAnd the second, a longer one, on what {x} did and what came of it." for x in ("this", "that")]


def test_long_inputs_take_linear_time():
    scores = np.tile([1.0, -1.5, 2.0, -0.5], 50_000)
    pages = ["</b>" * 100_000 + "<p>x", "<ul>" + "<li><b>x" * 50_000, "<p><i>x" * 50_000, "<div>" * 100_000 + "x" + "</div>" * 100_000]
    began = time.process_time()
    assert len(toxicity.maximal_segments(scores)) > 0
    assert all("x" in "".join(main_text.Page(page).lines()) for page in pages)
    assert time.process_time() - began < 30


def plain_segments(scores):
    """All maximal scoring segments by their definition: the best one, then those of what lies on either side."""
    best = max(((sum(scores[a:b]), -a, -b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[1], -best[2]
    return plain_segments(scores[:a]) + [(a, b)] + [(b + x, b + y) for x, y in plain_segments(scores[b:])]


def test_maximal_segments_by_definition():
    rng = random.Random(9)
    for _ in range(150):
        # Odd multiples of different sizes, so that no two sums are equal.
        scores = [rng.choice([-1, 1]) * (rng.random() + 0.01) for _ in range(rng.randint(0, 25))]
        assert [x[:2] for x in toxicity.maximal_segments(np.array(scores))] == plain_segments(scores)


def test_names_never_remove_the_article(spark):
    """Made-up pages, wrapped in elements whose names speak of something else."""
    article, plain = "<article><p class=notice>Text</p></article>", "<p>A text without a mark</p><div class=menu>Menu</div>"
    wraps = ["<div class='site no-sidebar'>{}</div>", "<div class=has-sidebar>{}</div>", "<div class=sidebar>{}</div>", "<form id=comments>{}</form>"]
    got = page_texts(spark, [("http://a.org/", x.format(y)) for y in (article, plain) for x in wraps])
    assert got == ["Text"] * 4 + ["A text without a mark"] * 4


def test_template_of_a_large_site(spark):
    """Made-up pages: a section's menu is on 6 of the 100 pages of a host."""
    menu = "<div><a href=/a>North</a> <a href=/b>South</a></div>"
    got = page_texts(spark, [("http://a.org/%d" % i, f"<body>{menu if i < 6 else ''}<p>Text {i}</p></body>") for i in range(100)])
    assert got == [f"Text {i}" for i in range(100)]
