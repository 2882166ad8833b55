"""Text operators against brute force or known answers, on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm import language_model
from seatwise.llm.decontamination import find_benchmark_items
from seatwise.llm.language_model import score_documents, train_language_model
from seatwise.llm.line_chunks import remove_repeated_chunks
from seatwise.llm.page_text import main_text
from seatwise.llm.personal_data import find_personal_data, luhn, mod97, personal_data_digest
from seatwise.llm.repeated_passages import remove_repeated_passages
from seatwise.llm.set_join import linked_documents
from seatwise.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

WORDS = "river stone lamp green walk quiet north seven table cloud paper train olive winter candle door".split()


def _documents(spark, texts):
    """Documents with an extra column whose name other tables use as well."""
    rows = [(i, text, "size") for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


def _prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def _edited(text, places):
    words = text.split()
    for place in places:
        words[place] = f"new{place}"
    return " ".join(words)


ODD = [None, "", "  \n ", "one", "One", "two words", "two words"]


@pytest.fixture(scope="module")
def texts():
    base = _prose(1, 200)
    near = [_edited(base, random.Random(i).sample(range(200), i % 6)) for i in range(30)]
    return ODD + near + [_prose(i, 80) for i in range(2, 12)] + [base[:400] + " " + _prose(20, 60)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_linked_documents_match_all_pairs(spark, texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {row.doc_id: row for row in linked_documents(_documents(spark, texts), width, percent).collect()}
    assert [got[i + 1].component_id - 1 for i in range(len(texts))] == group
    assert [got[i + 1].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("common_anchor", [50000, 3])
def test_repeated_passages_match_brute_force(spark, texts, common_anchor):
    texts = texts + ["ab" * 150, "é" * 120]
    seen, want = set(), {}
    for i, text in enumerate(texts, 1):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            piece = data[start:start + 100]
            gone[start:start + 100] |= piece in seen
            seen.add(piece)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                   hashlib.sha256(kept).hexdigest())
    rows = remove_repeated_passages(_documents(spark, texts), common_anchor=common_anchor).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) for row in rows} == want


def test_repeated_line_passages_are_removed_once(spark):
    passage = "\n".join(_prose(i, 12) for i in range(40, 52))
    texts = [None, "", "a\nb", f"{_prose(1, 9)}\n{passage}\n{_prose(2, 9)}",
             f"{_prose(3, 9)}\n{_prose(4, 9)}\n{passage}\n{_prose(5, 9)}", "\n\n\n\n", "\n\n\n\n"]
    rows = {row.doc_id: row for row in remove_repeated_chunks(_documents(spark, texts)).collect()}
    assert [rows[i].text for i in (1, 2, 3, 4, 6, 7)] == [texts[i - 1] for i in (1, 2, 3, 4, 6, 7)]
    assert rows[5].n_removed >= 6 and rows[5].text.startswith(_prose(3, 9)) and rows[5].text.endswith(_prose(5, 9))
    assert rows[5].size == "size"


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6])
def test_short_repeated_passages_go_whole(spark, count):
    lines = [_prose(i, 12) for i in range(60, 60 + count)]
    passage = "\n\n\n".join(["\n".join(lines[:-1]), lines[-1]])
    texts = [f"{_prose(1, 9)}\n{passage}\n{_prose(2, 9)}", f"{_prose(3, 9)}\n\n{passage}\n{_prose(4, 9)}",
             f"{passage}\n{_prose(5, 9)}\n{lines[0]}\n{_prose(6, 9)}", passage, "la\nla\nla\nla"]
    rows = {row.doc_id: row for row in remove_repeated_chunks(_documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(1, 6)] == [
        texts[0], f"{_prose(3, 9)}\n\n{_prose(4, 9)}", f"{_prose(5, 9)}\n{lines[0]}\n{_prose(6, 9)}", "", "la\nla"]
    assert [rows[i].n_removed for i in range(1, 6)] == [0, count + 2, count + 2, count + 2, 2]


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card number is a well-known test value.
    text = ("é write to a.b@mail.example.com or +49 (30) 1234-5678, host 10.0.0.1 not 999.1.1.1, "
            "card 4111 1111 1111 1111 not 4111 1111 1111 1112, iban GB82 WEST 1234 5698 7654 32, ssn 123-45-6789")
    rows = {row.doc_id: row for row in find_personal_data(_documents(spark, [text, None, ""])).collect()}
    assert [(span.kind, text[span.start:span.end]) for span in rows[1].spans] == [
        ("email", "a.b@mail.example.com"), ("phone", "+49 (30) 1234-5678"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("national_id", "123-45-6789")]
    assert rows[2].spans == rows[3].spans == []
    digest = personal_data_digest(_documents(spark, [None])).first()
    assert (digest.n_email, digest.spans, digest.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert luhn("4111111111111111") and not luhn("4111111111111112") and mod97("GB82WEST12345698765432")


def test_certain_personal_data_matches_plain_patterns(spark):
    # Random strings made up for the test.
    rnd = random.Random(8)
    bits = ["a.b@c-d.ef", "@", ".", "-", " ", "+", "(", "1.2.3.4", "256", "4111 1111 1111 1111", "5500-0000-0000-0004",
            "+49 30 1234567", "7", "000", "é", "x", "4242424242424242", "10.0.0.1"]
    texts = ["".join(rnd.choices(bits, k=rnd.randint(1, 12))) for _ in range(800)] + ["1.2.3." + "0" * 5000 + "4"]

    def digits(text):
        return re.sub("[^0-9]", "", text)

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                    lambda m: all(len(x) < 4 and int(x or 0) < 256 for x in (x.lstrip("0") for x in m.split(".")))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    found = {row.doc_id: row.spans for row in find_personal_data(_documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        want = {(kind, *m.span()) for kind, (pattern, right) in plain.items()
                for m in re.finditer(pattern, text) if right(m[0])}
        assert {(s.kind, s.start, s.end) for s in found[i] if s.kind in plain} == want, text


@pytest.mark.parametrize("text, number", [
    ("to DE89 3704 0044 0532 0130 00 BIC COBA", "DE89 3704 0044 0532 0130 00"),
    ("GB82WEST12345698765432 NOW", "GB82WEST12345698765432"), ("XDE89370400440532013000", None)])
def test_account_numbers_end_before_other_capitals(spark, text, number):
    spans = find_personal_data(_documents(spark, [text])).first().spans
    assert [text[s.start:s.end] for s in spans if s.kind == "iban"] == ([number] if number else [])


def test_changed_benchmark_questions_are_found(spark):
    ask = "Yesterday a farmer named {} had {} apples and he gave {} of them away so how many did {} keep for himself?"
    items = spark.createDataFrame([(7, ask.format("Tom", 15, 7, "Tom")), (8, None), (9, "too short")],
                                  "item_id long, text string")
    texts = ["Well. " + ask.format("Bob", 20, 9, "Bob"), ask.format("Bob", 20, 9, "Jack"), _prose(1, 50), None, "",
             ask.format("Tom", 15, 7, "Tom")]
    found = find_benchmark_items(_documents(spark, texts), items).collect()
    assert {(row.doc_id, row.item_id, row.literal) for row in found} == {(1, 7, False), (6, 7, True)}


def test_benchmark_questions_with_equal_numbers_are_found(spark):
    ask = "Yesterday a farmer named {} had {} apples and he gave {} of them away so how many did {} keep for himself?"
    items = spark.createDataFrame([(1, ask.format("Tom", 15, 7, "Tom"))], "item_id long, text string")
    equal = spark.createDataFrame([(1, ask.format("Tom", 8, 8, "Tom"))], "item_id long, text string")
    for known, numbers in ((items, (8, 8)), (equal, (15, 7))):
        found = find_benchmark_items(_documents(spark, [ask.format("Bob", *numbers, "Bob")]), known).collect()
        assert [(row.doc_id, row.cover, row.literal) for row in found] == [(1, 1.0, False)]


def test_benchmark_questions_with_other_names_are_found(spark):
    opening = "{0} has 15 red apples. {0} buys 7 more apples. {0} eats 3 apples. How many apples does {0} have now?"
    inside = ("On the way home {0} found 12 coins and then {0} lost 4 of them in the park, "
              "so how many coins did {0} bring to the old house in the end?")
    items = spark.createDataFrame([(1, opening.format("Tom")), (2, inside.format("Tom"))], "item_id long, text string")
    texts = [ask.format(name) for name in ("Mary", "Mary Ann", "Tom") for ask in (opening, inside)]
    found = find_benchmark_items(_documents(spark, texts + [_prose(1, 50)]), items).collect()
    assert {(row.doc_id, row.item_id, row.cover, row.literal) for row in found} == {
        (i + 1, i % 2 + 1, 1.0, i > 3) for i in range(6)}


def test_toxicity_learns_hidden_insults(spark):
    # Harmless invented words stand for insults.
    bad = ["grobnik", "flumpard"]
    texts = [_prose(i, 60) + (f" {bad[i % 2]} {_prose(i + 500, 9)} {bad[(i + 1) % 2]}" if i % 3 == 0 else "")
             for i in range(240)]
    documents = _documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = train_toxicity(documents, labels)
    scores = {row.doc_id: row.score for row in score_toxicity(documents, model).collect()}
    assert all((scores[i + 1] >= 0.5) == (i % 3 == 0) for i in range(200, 240))
    odd = {row.doc_id: row.score for row in score_toxicity(
        _documents(spark, [None, "", "g r o b n i k", "a gr0bnik!"]), model).collect()}
    assert odd[1] == odd[2] == 0 and odd[3] >= 0.5 and odd[4] >= 0.5
    assert drop_toxic(documents, model).where("doc_id > 200").count() == 27


def test_toxicity_learns_words_of_three_letters(spark):
    # "zub" is an insult made up for this test.
    texts = [f"{_prose(seed, 60)} {'zub' if seed % 2 else 'can'} {_prose(seed + 500, 9)}" for seed in range(400)]
    documents = _documents(spark, texts)
    toxic = documents.selectExpr("doc_id", "cast(text like '%zub%' as int) toxic")
    scores = score_toxicity(documents, train_toxicity(documents, toxic.where("doc_id <= 300")))
    wrong = scores.join(toxic, "doc_id").where("doc_id > 300 and (score >= 0.5) <> (toxic = 1)")
    assert wrong.count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)], [(None, None)]])
def test_toxicity_is_low_without_both_labels(spark, labels):
    documents = _documents(spark, [_prose(1, 30), _prose(2, 30), None])
    model = train_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(row.score < 0.5 for row in score_toxicity(documents, model).collect())
    assert drop_toxic(documents, model).count() == 3


def test_language_model_prefers_ordered_text(spark):
    ordered = " ".join(WORDS * 40)
    documents = _documents(spark, [ordered] * 20 + [_prose(3, 640), None, ""])
    rows = {row.doc_id: row for row in score_documents(documents, train_language_model(documents)).collect()}
    assert rows[1].mean_log_likelihood > rows[21].mean_log_likelihood
    assert rows[1].n_words == 640 and rows[22].mean_log_likelihood is None and rows[23].log_likelihood == 0


def test_language_model_learns_which_words_belong_together(spark):
    rng = np.random.default_rng(5)

    def pairs(count, matching):
        first = rng.integers(0, 1000, count)
        second = first if matching else rng.permutation(first)
        return " ".join(f"left{a} right{b}" for a, b in zip(first, second, strict=True))

    model = train_language_model(_documents(spark, [pairs(500, True) for _ in range(400)]))
    true, shuffled = (score_documents(_documents(spark, [pairs(3000, matching)]), model).first().mean_log_likelihood
                      for matching in (True, False))
    assert true > shuffled + 1
    assert shuffled > -np.log(2000) - 3


def test_language_model_without_texts(spark):
    documents = _documents(spark, [None, ""])
    model = train_language_model(documents.limit(0))
    assert [row.log_likelihood for row in score_documents(documents, model).collect()] == [0, 0]
    assert np.isfinite(score_documents(_documents(spark, ["some words " * 20000]), model).first().log_likelihood)


def test_main_text_of_a_page():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>First <b>bold</b>\n text<p>Yes.</article><div class='comments'><p>Nice text, thank you all!</p></div>"
            "<footer>Legal</footer><script>var x = '<p>no</p>'</script>")
    assert main_text(page) == "A & B\nFirst bold text\nYes."
    assert main_text("") == "" and main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("before, after", [
    ("<body class='no-sidebar'>", ""), ("<body class='sidebar'>", ""), ("<div class='content with-sidebar'>", "</div>"),
    ("<div class='widget'>", "</div>"), ("<form id='page'>", "</form>"), ("<div class='right-sidebar'><article>", "</article></div>")])
def test_wrappers_keep_the_article(before, after):
    text = _prose(1, 40)
    page = (f"{before}<div class='entry-header'><h1>A title</h1></div><p>{text}</p><p>{text}</p>{after}"
            f"<div class='site-footer'><p>{text}</p></div><div class='related'><article><p>{text}</p></article></div>")
    assert main_text(page) == f"A title\n{text}\n{text}"


@pytest.mark.parametrize("before, after", [
    ("", ""), ("<article>", "</article>"), ("<nav><a>Home</a></nav>", ""), ("", "<footer>Legal notes</footer>"),
    ("", "<div class='user-comments'><p>I liked this text a lot, thank you all for it!</p></div>")])
def test_the_last_paragraph_stays(before, after):
    text = _prose(1, 40)
    assert main_text(f"{before}<h1>A title</h1><p>{text}</p><p>{text}</p>{after}") == f"A title\n{text}\n{text}"
    assert main_text("<p>One sentence only.</p>") == "One sentence only."


def test_linked_blocks_between_paragraphs_go():
    text = _prose(1, 40)
    link = "<p><a href=x>Seven more stories for you to read</a></p>"
    assert main_text(f"<h1>A title</h1><p>{text}</p>{link}<p>{text}</p>{link}") == f"A title\n{text}\n{text}"


def test_language_model_learns_from_every_place_once():
    texts = pa.RecordBatch.from_pydict({"text": ["one two three four five six seven", None, "eight", "nine ten"]})
    model = language_model.WindowModel(language_model._digit_shares(np.zeros(language_model.CODES)),
                                       np.zeros(sum(language_model._SIZES), np.float32))
    assert sum(language_model._train(model, [texts], turn)[1] for turn in range(language_model.ROUNDS)) == 10
