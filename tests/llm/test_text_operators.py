"""Text operators against brute-force versions, round trips and held-out texts, on small rows made up here."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from data_folders import data_dir
from odd_documents import no_docs, odd_docs
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from strata.llm import exact_dedup, language_id, main_text, mixing, near_duplicates, packing, quality_rules, range_coder, repeated_passages, token_files, url_reputation
from strata.llm.tokens import WordTokenizer, tokenizer_json

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def test_tokens_equal_the_librarys():
    odd = ["", None, " a  b\n\n c ", "don't\u00a0stop\u3000now \u2003x", "a\x1c!b", "<|endoftext|> x", "Σας ΟΔΟΣ 12 345", "tab\t \tend "]
    odd += ["one<|endoftext|>two <|endoftext|>\n<|startoftext|><|endoftext|", "a \x00|\x00 b<|endoftext|>\x00"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_str(tokenizer_json(name))
        ids, ends = WordTokenizer(tokenizer_json(name), memory_bits=1).encode(odd)
        found = [x.tolist() for x in np.split(ids, ends[:-1])]
        assert found == [tokenizer.encode(x or "", add_special_tokens=False).ids for x in odd]


def test_added_tokens_take_their_white_space_and_longest_match():
    tokenizer = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    tokenizer.add_special_tokens([AddedToken("<m>", lstrip=True, rstrip=True), AddedToken("<m>>"), AddedToken("word", single_word=True)])
    tokenizer.add_tokens(["<call>"])
    texts = ["a  <m> \n b<m>>c", "word words a word. <call>x</call>", "<m> <m>", " <m>>"]
    ids, ends = WordTokenizer(tokenizer.to_str()).encode(texts)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 300_000])
def test_range_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    block = range_coder.encode(ids)
    assert (range_coder.decode(block) == ids).all()
    assert n < 5000 or len(block) < 2 * n


def test_range_coder_notices_damage():
    block = bytearray(range_coder.encode(np.arange(1000, dtype=np.uint32)))
    block[-100] ^= 1
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.decode(bytes(block))
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.decode(bytes(block[:30]))


def test_token_files_round_trip(spark, odd_docs, workdir):
    text = tokenizer_json("byte_bpe_50k.json")
    token_files.write_token_files(odd_docs, f"{workdir}/ids", text, 2)
    found = token_files.read_token_files(spark, f"{workdir}/ids", ids=True).orderBy("start").collect()
    assert len(found) == odd_docs.count()
    tokenizer, at = Tokenizer.from_str(text), 0
    texts = defaultdict(list)
    for row in odd_docs.collect():
        texts[row.doc_id].append(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2])
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in found), key=lambda x: (x is not None, x))
    for row in found:
        assert row.start == at and row.n_tokens == len(row.ids)
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        texts[row.doc_id].remove(row.ids)
        at += row.n_tokens


def least_sequences(lengths: np.ndarray, room: int) -> int:
    """A lower bound for bin packing: pieces above half the room never share, and small ones fill only what fits."""
    bounds = [-(-int(lengths.sum()) // room)]
    for k in range(1, room // 2 + 1):
        alone, large, small = lengths[lengths > room - k], lengths[(lengths > room // 2) & (lengths <= room - k)], lengths[(lengths >= k) & (lengths <= room // 2)]
        over = int(small.sum()) - (len(large) * room - int(large.sum()))
        bounds.append(len(alone) + len(large) + max(0, -(-over // room)))
    return max(bounds)


def test_packing_places_every_piece_once(odd_docs):
    text = tokenizer_json("word_bpe_49k.json")
    found = packing.pack_documents(odd_docs, text, 1, room=512).toPandas()
    sizes = [len(Tokenizer.from_str(text).encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect()]
    assert found.length.sum() == sum(sizes) and len(found) == sum(-(-n // 512) for n in sizes)
    placed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum() - found.length == found.offset).all() and placed.length.sum().max() <= 512
    assert found.sequence_id.nunique() <= least_sequences(found.length.to_numpy(), 512) + 1


def test_plan_covers_a_histogram():
    counts = np.random.default_rng(0).poisson(40, 257)
    counts[0] = 0
    used, sequences = np.zeros(257, int), 0
    for filling, times in packing.plan_sequences(counts, 256):
        assert sum(a * n for a, n in filling) <= 256
        sequences += times
        for length, n in filling:
            used[length] += n * times
    assert (used == counts).all() and sequences <= 1.01 * least_sequences(np.repeat(np.arange(257), counts), 256)


def test_mix_meets_targets(odd_docs):
    rows = mixing.mix_sources(odd_docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size) for r in rows) == sorted((r.doc_id is None, r.doc_id or 0, len(WORDS(r.text or ""))) for r in odd_docs.collect())
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(odd_docs.repartition(5)).collect()))


def test_targets_share_out_what_small_sources_cannot_use(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sources, (5, 2, 1), 3).collect()}
    # a stops at 30 and c at 0; b has weight 2 and null weight 5 of the other 1480.
    assert targets["a"] == 30 and targets["c"] == 0
    assert targets["b"] == pytest.approx(1480 * 2 / 7) and targets[None] == pytest.approx(1480 * 5 / 7)


def test_many_small_documents_come_near_the_target(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.repeat(F.lit("w "), (F.col("id") % 20 + 1).cast("int")).alias("text"))
    rows = mixing.mix_sources(docs).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 20 for r in rows)


def test_exact_duplicates(odd_docs):
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    digest = F.sha2(exact_dedup.without_spaces("text"), 256).alias("digest")
    found = defaultdict(list)
    for r in exact_dedup.exact_duplicates(odd_docs, carry=[digest]).collect():
        found[r.digest].append(r)
    assert len(found) == len(groups)
    for text, members in groups.items():
        rows = found[hashlib.sha256(text.encode()).hexdigest()]
        assert Counter(r.doc_id for r in rows) == Counter(m[2] for m in members)
        assert {r.group_size for r in rows} == {len(members)} and {r.keep_id for r in rows} == {min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]}
        assert [r.doc_id for r in rows if r.kept] == [rows[0].keep_id]


def _shingles(text):
    words = WORDS(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(odd_docs):
    rows = [(r.doc_id, _shingles(r.text)) for r in odd_docs.where("doc_id is not null").collect()]
    root = {k: k for k, _ in rows}
    for _ in rows:
        for a, x in rows:
            for b, y in rows:
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(odd_docs.where("doc_id is not null")).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((k, len(x), root[k]) for k, x in rows)


def test_repeated_passages(odd_docs):
    docs = {r.doc_id: WORDS(r.text or "") for r in odd_docs.where("doc_id is not null").collect()}
    first = {}
    for key in sorted(docs):
        for i in range(len(docs[key]) - 49):
            first.setdefault(tuple(docs[key][i : i + 50]), key)
    for most in (40_000, 0):
        repeated_passages.MOST_PIECES = most or 1
        found = repeated_passages.remove_repeated_passages(odd_docs, texts=True).collect()
        assert len(found) == odd_docs.count()
        for r in found:
            if r.doc_id is None:
                assert r.n_removed == 0
                continue
            words = docs[r.doc_id]
            gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < r.doc_id for j in range(i, i + 50)}
            assert (r.n_words, r.n_removed) == (len(words), len(gone))
            assert r.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    repeated_passages.MOST_PIECES = 40_000


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = language_id.learn_languages(docs.where(~language_id.held_out()))
    found = language_id.predict_languages(docs.where(language_id.held_out()), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) and all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(odd_docs):
    model = language_id.LanguageModel({("en", "the"): 3, ("fr", "le"): 3})
    found = language_id.predict_languages(odd_docs, model, names=("kept", "score")).collect()
    assert all((r.kept == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in found) and len(found) == odd_docs.count()


def test_quality_counts(odd_docs):
    texts = Counter()
    for r in odd_docs.collect():
        w, lines = WORDS(r.text or ""), [x for x in (r.text or "").split("\n") if WORDS(x)]
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        texts[r.doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)), len(repeated)] += 1
    report = quality_rules.quality_report(odd_docs).collect()
    assert texts == Counter(tuple(r)[:6] for r in report)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept) for r in report)


def test_line_faults():
    assert quality_rules.line_fault("A plain sentence that says something.") is None
    assert quality_rules.line_fault("Home | News | Sport | Contact") == "navigation"
    assert quality_rules.line_fault("Licensed under the Apache License, Version 2.0.") == "boilerplate"
    assert quality_rules.line_fault("BUY!! NOW!! ONLY!! TODAY!! HERE!! FOR!! YOU.") == "punctuation"


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.net/en/x?q", "https://x.net/a", "https://x.net", "http://example.com/de/1#t", "http://w.org/fr/", "http://bad.com/1", "http://ok.com/1", "no url", None, "a://b?c://d/e"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.com", 0)] * 40 + [("ok.com", 1)] * 40 + [(None, 1), ("ok.com", None)], "host string, good int")
    found = {r.page_id: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert [(found[i].host, found[i].path) for i in (0, 2, 7, 8, 9)] == [("a.example.net", "/en/x"), ("x.net", ""), ("", ""), ("", ""), ("b", "")]
    assert [found[i].rule for i in range(7)] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None]
    assert [found[i].verdict for i in (0, 1, 3, 4, 5, 6, 8)] == ["allow", "block", "block", "allow", "block", "allow", "allow"]


def test_main_text():
    article = "<h1>Big &amp; small</h1><p>One&nbsp;two <b>three</b>.<p>Of.<div class='ad-box'>Buy now</div><ul><li>a b<li>c d</ul><form>Name</form><p>Last 3 < 4.</p>"
    around = "<html><head><title>x</title></head><body><nav>Home News</nav>{}<section id=comments><p>Nice post, thank you all</p></section><footer>foot</footer>"
    weights = main_text.Weights([around.format(f"<article>{article}</article>")])
    wanted = "Big & small\nOne two three.\nOf.\na b\nc d\nLast 3 < 4."
    assert main_text.main_text(around.format(f"<article>{article}</article>"), weights) == wanted
    assert main_text.main_text(around.format(f"<div>{article}</div>"), weights) == wanted
    assert [main_text.main_text(x, weights) for x in (None, "", "<p>", "<!-- x", "<p>x</p><script>y")] == ["", "", "", "", "x"]


def test_main_text_in_wrappers_named_after_their_layout():
    text = "<h1>Title</h1><p>One two three four five six seven.</p>"
    page = "<html class=no-header><body class='blog has-sidebar'>{}<div class='site-footer'>Imprint</div></body></html>"
    comments = "<div id=comments><article class=comment-body>Nice post</article></div>"
    weights = main_text.Weights([page.format(f"<article>{text}</article>")])
    for inner in (
        f"<article class=sidebar>{text}</article>{comments}",
        f"<article>{text}<article class=comment>Nice post</article></article>",
        f"<div class='sidebar-left'><article>{text}</article>{comments}</div>",
        f"<div class=widget><main id=nav>{text}</main></div>",
        f"<div class='no-sidebar nav-open'>{text}</div><div class='ad-box'>Buy now</div>",
    ):
        assert main_text.main_text(page.format(inner), weights) == "Title\nOne two three four five six seven."
    assert main_text.main_text(f"<body><div class=header>{text}</div></body>", weights) == "Title\nOne two three four five six seven."


def test_main_text_behind_unclosed_elements():
    page = "<html><head><meta charset=utf-8><title>x</title>{}<body><article><p>One two {} three.<p>Four five.</article>"
    weights = main_text.Weights([page.format("</head>", "")])
    wanted = "One two three.\nFour five."
    assert main_text.main_text(page.format("<link rel=icon><style>p{}</style>", ""), weights) == wanted
    assert main_text.main_text("<head><title>x</title><p>One two three.<p>Four five.", weights) == wanted
    for inner in (
        "<svg/>",
        "<svg class=icon /> <math/>",
        "<svg><path d='M0'/><text>no</text></svg>",
        "<svg><g><svg/><text>no</text></g><text>no</text></svg>",
        "<object><object><p>no</p></object><p>no</p></object>",
        "<template><div>no</div></template>",
        "<svg><path/><text>no</text><b></b>",
        "<button-group></button-group>",
    ):
        assert main_text.main_text(page.format("</head>", inner), weights) == wanted, inner
    for inner in ("<button>no", "<select><option>no<option>no", "<noscript>no", "<object data=x>no", "<template>no", "<svg><text>no", "<math><mi>no"):
        for later in ("", "<button>no</button><svg></svg>"):
            assert main_text.main_text(f"<p>One two three.</p>{inner}<p>Four five.{later}</p>", weights) == wanted, inner


def test_main_text_below_many_unclosed_elements():
    text = "<p>One two three four.</p>"
    weights = main_text.Weights([f"<nav>Home</nav><article>{text}</article>"])
    deep = "<div>" + "<font>" * 3000
    assert main_text.main_text(f"{deep}<nav>Home News</nav>{text}", weights) == "One two three four."
    assert main_text.main_text(f"{deep}Menu<article>{text}</article>Imprint", weights) == "One two three four."
    # The end of the inner div leaves the outer aside open.
    assert main_text.main_text(f"<aside><div>{'<font>' * 3000}<aside>x</aside>Buy now</div></aside>{text}", weights) == "One two three four."


def test_empty_tables(spark, no_docs, workdir):
    text = tokenizer_json("word_bpe_49k.json")
    token_files.write_token_files(no_docs, f"{workdir}/none", text, 2)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    outcomes = spark.createDataFrame([], "host string, good int")
    model = language_id.learn_languages(no_docs)
    for found in (
        token_files.read_token_files(spark, f"{workdir}/none"),
        packing.pack_documents(no_docs, text, 1),
        mixing.mix_sources(no_docs),
        exact_dedup.exact_duplicates(no_docs),
        near_duplicates.near_duplicates(no_docs),
        repeated_passages.remove_repeated_passages(no_docs),
        language_id.predict_languages(no_docs, model),
        quality_rules.quality_report(no_docs),
        url_reputation.judge_urls(pages, outcomes),
        main_text.extract_main_text(pages, main_text.learn_weights(pages)),
    ):
        assert found.count() == 0
