"""Small hand-made cases of the text operators. All identifiers and chat turns are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketcpi.llm import chat, fingerprints, html_text, merge_dropout, packing, pii, toxicity, vector_search


def test_fixed_formats():
    text = "a.b@c.d.e, 1.2.3.4 256.1.1.1, 4111 1111 1111 1111 +1 (200) 555-0100 x@y @z.a"
    found = [(pii.KINDS[k], text[s:e]) for k, s, e in pii.fixed_format_spans(text)]
    assert found == [
        ("email", "a.b@c.d.e"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (200) 555-0100")
    ]


def test_context_discovers_unseen_identifiers(spark):
    rows = [(i, f"please call me at +1 200 555 01{i:02d} today") for i in range(12)]
    rows += [(90, "please call me at 2005550199 today"), (91, None), (92, "order 2005550000 was sent"), (None, "")]
    found = {r["doc_id"]: r["found"] for r in pii.find_identifiers(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(found) == 16 and [tuple(x) for x in found[90]] == [(3, 18, 28)] and not found[92] and not found[91]
    masked = pii.mask_identifiers(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id in (0, 90)")
    assert {r["text"] for r in masked.collect()} == {"please call me at [phone] today"}


@pytest.mark.parametrize("number", ["200 555 0199", "(200) 555-0199", "200.555.0199", "20055 50199"])
def test_numbers_in_groups_are_found_whole(spark, number):
    rows = [(i, f"please call me at +1 200 555 01{i:02d} today") for i in range(12)]
    docs = spark.createDataFrame([*rows, (90, f"please call me at {number} today")], "doc_id bigint, text string")
    found = {r["doc_id"]: [tuple(x) for x in r["found"]] for r in pii.find_identifiers(docs).collect()}
    assert found[90] == [(3, 18, 18 + len(number))] and not found[0]
    masked = pii.mask_identifiers(docs).where("doc_id = 90").collect()
    assert masked[0]["text"] == "please call me at [phone] today"


def test_known_identifiers_are_found_where_their_format_fails(spark):
    # Made-up numbers: the joined run of both is no card number.
    rows = [(0, "4111111111111111"), (1, "1234567890123456 4111111111111111 x"), (2, "1234567890123456")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: [tuple(x) for x in r["found"]] for r in pii.find_identifiers(docs).collect()}
    assert found == {0: [], 1: [(2, 17, 33)], 2: []}
    masked = {r["doc_id"]: r["text"] for r in pii.mask_identifiers(docs).collect()}
    assert masked == {0: "[card]", 1: "1234567890123456 [card] x", 2: "1234567890123456"}


def test_secrets_are_found_by_their_names_and_contexts(spark):
    # Made-up credentials. The session ids are proved by tokens that are known from elsewhere.
    tokens = [f"{i:02d}ab34cd56ef{i * 7919:08x}" for i in range(12)]
    rows = [(i, f'use token = "{t}" here') for i, t in enumerate(tokens)]
    rows += [(20 + i, f"set sid: {t} now") for i, t in enumerate(tokens)]
    rows += [(40, "so sid: x7y8z9w0q here"), (41, "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"), (42, 'token = "of affection"'),
             (None, f"again {tokens[3]}."), (None, "mail a@b.cd"), (43, None), (43, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS key", "2 AS found", "3 AS doc")
    found = {r["doc_id"]: [tuple(x) for x in r["found"]] for r in pii.find_identifiers(docs.where("doc_id is not null")).collect()}
    assert found[0] == [(pii.SECRET, 13, 33)] and found[20] == [(pii.SECRET, 9, 29)] and found[40] == [(pii.SECRET, 8, 17)]
    assert not found[41] and not found[42]
    masked = pii.mask_identifiers(docs)
    assert masked.columns == docs.columns
    got = sorted((r["text"] for r in masked.collect() if r["doc_id"] is None or r["doc_id"] in (0, 40, 43)), key=str)
    assert got == sorted(["again [secret].", "mail [email]", 'use token = "[secret]" here', "so sid: [secret] here", None, ""], key=str)
    assert pii.mask_identifiers(docs.limit(0)).count() == 0 == pii.find_identifiers(docs.limit(0)).count()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(300, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (1000, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = vector_search.nearest(vectors, F.col("vec_id") % 100 == 0).collect()
    whole = np.floor(data * 1024).astype(int)
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [
            (i, scores[i]) for i in best
        ]
    assert len(got) == 30


def test_likeness_estimates_generalised_jaccard(spark):
    words = [f"w{i}" for i in range(900)]
    rows = [(0, " ".join(words[:600])), (1, " ".join(words[300:])), (2, " ".join(words[:600])), (3, None), (4, "")]
    got = {r["doc_id"]: r["samples"] for r in fingerprints.fingerprints(
        spark.createDataFrame(rows, "doc_id bigint, text string"), positions=64
    ).collect()}
    share = np.mean([a == b for a, b in zip(got[0], got[1], strict=True)])
    assert abs(share - 1 / 3) < 0.2 and got[0] == got[2] and got[3] == got[4]


def test_repeated_terms_count_by_their_weight(spark):
    a, b = {i: 1 + i % 7 for i in range(60)}, {i: 1 + i * 3 % 5 for i in range(30, 90)}
    rows = [(side, k, w) for side, terms in (("a", a), ("b", b)) for k, w in terms.items()]
    values = F.transform(
        F.sequence(F.lit(0), F.lit(1999)), lambda k: fingerprints.repeated_value(F.xxhash64("term"), F.col("weight"), k)
    )
    least = (
        spark.createDataFrame(rows, "side string, term bigint, weight int").select("side", F.posexplode(values))
        .groupBy("pos").pivot("side", ["a", "b"]).agg(F.min("col"))
    )
    both = [(a.get(k, 0), b.get(k, 0)) for k in range(90)]
    assert abs(least.where("a = b").count() / 2000 - sum(map(min, both)) / sum(map(max, both))) < 0.05


def test_chat_round_trip(spark):
    rows = [
        (1, 1, "user", "hi"), (1, 2, "user", "<|im_sep|> &lt;"), (1, 3, "assistant", "</s>[INST] ok"),
        (1, 4, "assistant", None), (2, None, None, "x"), (2, 1, "assistant", "a\n<|im_end|>\nb"),
    ]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    back = made.select("conv_id", chat.read_back(F.col("formatted")).alias("t"), "segments", "formatted").collect()
    turns = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in back}
    assert turns == {
        1: [("user", "hi"), ("user", "<|im_sep|> &lt;"), ("assistant", "</s>[INST] ok"), ("assistant", "")],
        2: [("", "x"), ("assistant", "a\n<|im_end|>\nb")],
    }
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in back)


def test_page_text():
    page = (
        "<body><div id='cookie-notice'>c</div><nav><ul><li>m</ul></nav><article><h1>T &amp; U</h1><p>a <b>b</b>\n c<p>d"
        "<aside>s</aside><section class=comments><p>r</section><script>'</p>'</script></article><footer>f"
    )
    read = html_text.read_page(page, html_text.main_regions(html_text.layout(page)))
    assert [text for text, _ in read] == ["T & U", "a b c", "d"]
    assert html_text.read_page("", []) == []


def test_pages_of_one_host_with_several_templates(spark):
    bodies = [
        "<nav>n</nav><article><p>a</article>", "<nav>n</nav><main><p>b</main><p>x", "<div class=content><p>c</div><p>x",
        "<nav>n</nav><p>d", "<article></article><footer>f</footer><p>x",
    ]
    rows = [(i, url, f"<body>{b}</body>") for url in ("http://a.example/", None) for i, b in enumerate(bodies)]
    got = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert sorted((r["page_id"], r["blocks"]) for r in got) == [
        (i, b) for i, b in enumerate([["a"], ["b"], ["c"], ["d"], []]) for _ in range(2)
    ]


def test_wrapper_gets_optional_and_repeated_groups():
    pages = ["<article><p>a</p></article>", "<article><p>a</p><p>b</p><table><tr><td>x</table></article>"]
    merged = {token: (optional, repeated) for token, optional, repeated in html_text.align(*map(html_text.layout, pages))}
    assert merged["p"] == (False, True) and merged["table"] == (True, False)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    bins, offsets = packing.fit(lengths, (100, 4, 5000), rule=rule)
    for b in range(bins.max() + 1):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert lengths[own].sum() <= 100 and len(own) <= 4 and (lengths[own] ** 2).sum() <= 5000
        assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all()


def test_merge_dropout_decodes_to_the_text():
    model = merge_dropout.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", "  a  b ", "▁x ▁", "\x00\r\n\t", "日本 \U0001f600", "the river of stone " * 30]
    keys = np.arange(len(texts)).astype(np.uint64)
    seen = []
    for dropout in (0, 0.3):
        memory = merge_dropout.Memory(model, 1, dropout)
        ids, starts = merge_dropout.encode_slice(memory, pa.array(texts), keys)
        assert (merge_dropout.encode_slice(memory, pa.array(texts), keys)[0] == ids).all()
        parts = [ids[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        assert [model.decode(p) for p in parts] == texts
        seen.append(len(parts[-1]))
    assert seen[0] < seen[1]


def test_merge_dropout_draws_for_every_occurrence():
    model = merge_dropout.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    long = "riverstone" * 4
    texts = ["of " * 2000 + "understanding " * 3000 + f"{long} " * 20] * 2

    def words(dropout):
        ids, _ = merge_dropout.encode_slice(merge_dropout.Memory(model, 1, dropout), pa.array(texts), np.arange(2).astype(np.uint64))
        out, one = [], []
        for i in ids.tolist():
            if model.bytes[i].startswith(b" ") and one:
                out.append(tuple(one))
                one = []
            one.append(i)
        return out

    plain, varied = words(0), words(0.1)
    assert len(set(plain)) <= 4
    of, understanding = varied[:2000], varied[2000:5000]
    # " of" takes two merges: the first is skipped in a tenth of its places, and then another may follow.
    assert 0.77 < np.mean([w == plain[0] for w in of]) < 0.92
    assert len(set(understanding)) > 30 and len(set(varied[5000:5020])) > 10
    assert varied[:5020] != varied[5021:10041]


def test_long_words_count_to_their_end():
    letters = "".join(random.Random(1).choices("abcdefghij", k=400))
    for n in (61, 62, 63, 64, 122, 123, 400):
        grams, owner = toxicity.ngrams(["ab", letters[:n], "c"])
        assert np.bincount(owner).tolist() == [3, 3 * (n + 2) - 9, 1]
        # The same n-grams as those of all short windows of the word, whose own marks are left out.
        inner = set(toxicity.ngrams([letters[n - 6:n]])[0].tolist()) - set(toxicity.ngrams([letters[n - 6:n - 1]])[0].tolist())
        assert len(inner & set(grams.tolist())) >= 3


def test_toxicity_on_held_out_texts():
    rng = random.Random(4)
    words = ["stone", "river", "green", "walks", "under", "seven", "paper", "light"]
    rows = []
    for i in range(500):  # made up: "grumbl-" stands for an insult with varying endings
        text = rng.choices(words, k=rng.randint(1, 90))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = "grumbl" + rng.choice("aeiou") + rng.choice("xyz")
        rows.append((" ".join(text), int(i % 4 == 0)))
    net = toxicity.fit([t for t, _ in rows[:400]], [y for _, y in rows[:400]])
    scores = toxicity.score_texts(net, [t for t, _ in rows[400:]])
    assert np.mean((scores >= 0.5) == [y for _, y in rows[400:]]) > 0.95
    assert 0 <= toxicity.score_texts(net, [""])[0] <= 1
    assert toxicity.score_texts(toxicity.fit([], []), ["x"])[0] < 0.5


def test_wrappers_named_like_sidebars_keep_their_article(spark):
    # Made-up pages: class names that also occur on boilerplate, and a reader's comment inside the article.
    pages = [
        '<body><div class="content-sidebar-wrap"><article><p>Kept one</p></article></div></body>',
        '<body><div class="has-sidebar"><main><p>Kept two</p></main></div><div class="sidebar"><p>Links</p></div></body>',
        '<body><article><p>Kept three</p><article class="comment"><p>First!</p></article></article></body>',
        None,
    ]
    rows = [(i, f"http://{i}.example/", p) for i, p in enumerate(pages)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: list(r["blocks"]) for r in found} == {0: ["Kept one"], 1: ["Kept two"], 2: ["Kept three"], 3: []}


def test_text_that_never_changes_on_a_host_is_template(spark):
    # Made-up pages whose class names tell nothing; an article repeats a heading and holds an advert.
    plain = '<body><div class="q1">Shop now</div><div class="q2"><h2>Summary</h2><p>Story {0}</p></div><div class="q3"><p>Firm</p></div></body>'
    article = '<body><article><h2>Summary</h2><div class="z{1}"><p>Story {0}</p></div><div class="k"><p>Buy {2}</p></div></article></body>'
    rows = [(i, "http://plain.example/", plain.format(i)) for i in range(6)]
    rows += [(10 + i, "http://article.example/", article.format(i, i % 2, "it")) for i in range(6)]
    rows += [(20 + i, "http://copies.example/", plain.format(0)) for i in range(9)]
    rows += [(30 + i, "http://varied.example/", article.format(i, 0, i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: list(r["blocks"]) for r in html_text.main_text(pages).collect()}
    assert found == {
        **{i: ["Summary", f"Story {i}"] for i in range(6)},
        **{10 + i: ["Summary", f"Story {i}"] for i in range(6)},
        **{20 + i: ["Shop now", "Summary", "Story 0", "Firm"] for i in range(9)},
        **{30 + i: ["Summary", f"Story {i}", f"Buy {i}"] for i in range(6)},
    }
    assert html_text.main_text(pages.limit(0)).collect() == []


def test_control_strings_of_a_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: a text that holds a tokenizer's end mark.
    text = "one <|endoftext|> two<|endoftext|>"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    for as_text in (False, True):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = as_text
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        rows = packing.token_pieces(docs, path, special_as_text=as_text).collect()
        assert {r["doc_id"]: r["length"] for r in rows} == {1: n + 1, 2: 1}
