"""Quality rules, pseudonyms, page texts and chats on small made-up rows."""

import re
from collections import Counter

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from marketlens.llm import chat, html_text, pseudonyms, quality_rules


def test_measures_equal_a_plain_count(spark, documents, empty):
    texts = ["a b c x a b c y a b c", "one two three four", "l1\nl1\n\n \nl1 #*|", " ".join(f"w{i % 90} v{i % 90}" for i in range(900))]
    df = documents.union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    for r in quality_rules.judged(df).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.measured.n_words, r.measured.word_chars, r.measured.n_symbols, r.measured.n_dup_lines,
                r.measured.n_repeat_words) == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                                               len(lines) - len(set(lines)), len(repeated)), r.doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_rules.judged(empty).count() == 0


def test_prose_is_kept_and_junk_is_not(spark):
    prose = " ".join(f"the house{i} of my{i} friend{i} is near{i} a river{i}." for i in range(12))
    texts = {"prose": prose, "symbols": prose.replace(" ", "*** "), "no stop words": re.sub(r"\b(the|of|is|a)\b", "zz", prose),
             "short": prose[:80], "shouting": prose.replace(" ", "!! ")}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    assert [r.name for r in quality_rules.judged(df).where("kept").collect()] == ["prose"]


# Made-up personal data; the card numbers have right and wrong check digits.
PRIVATE = ("Mail ann.b7@mail.example.org or +1 (407) 555-7710, card 4111 1111 1111 1111 from 10.20.30.40, born "
           "1984-02-29, id 123-45-6789.")
HARMLESS = "Not 4111111111111112, 1984-02-30, 999.1.2.3 or version 1.2.3.4.5; 12 apples for 1,299.00."


def test_pseudonyms_keep_formats_and_links(spark, empty):
    df = spark.createDataFrame([(1, PRIVATE), (2, "again: " + PRIVATE), (3, HARMLESS), (4, None), (5, "")],
                               "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymize(df, "key").collect()}
    assert got[2] == "again: " + got[1] and got[3] == HARMLESS
    assert got[4] is None and got[5] == ""
    assert re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub(r"from \S+", "", got[1]))) == re.sub(
        r"\d", "0", re.sub("[a-z]", "a", re.sub(r"from \S+", "", PRIVATE)))
    values = regex.findall(pseudonyms.ANY, got[1])
    assert len(values) == 6 and not set(values) & set(regex.findall(pseudonyms.ANY, PRIVATE))
    card = [int(x) for x in re.sub(r"\D", "", values[2])][::-1]
    assert (sum(card[::2]) + sum(2 * x - 9 * (x > 4) for x in card[1::2])) % 10 == 0
    other = pseudonyms.pseudonymize(df, "other key").where("doc_id = 1").first().text
    assert other != got[1]
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


def test_equal_values_stay_linked_in_every_spelling(spark):
    """Made-up numbers and dates, each written in several ways."""
    same = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["3782 822463 10005", "378282246310005"],
            ["+1 (407) 555-7710", "407.555.7710", "407-555-7710"]]
    df = spark.createDataFrame([(i, v) for i, group in enumerate(same) for v in group], "n int, text string")
    found = {}
    for r in pseudonyms.pseudonymize(df.selectExpr("n", "text AS old", "text"), "key").collect():
        assert re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", r.old) and r.text != r.old
        found.setdefault(r.n, set()).add(re.sub(r"^\+1|\D", "", r.text))
    assert [len(found[n]) for n in range(3)] == [1, 1, 1]
    dates = spark.createDataFrame([("1984-02-29",), ("29/02/1984",), ("30/02/1984",)], "text string")
    iso, other, wrong = (r.text for r in pseudonyms.pseudonymize(dates, "key").collect())
    assert other == "/".join(reversed(iso.split("-"))) != "29/02/1984" and wrong == "30/02/1984"


def test_account_numbers_keep_country_and_right_check_digits(spark):
    """Made-up texts with published example numbers, one with wrong check digits."""
    def remainder(number):
        number = number.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97

    numbers = ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "BE68 5390 0754 7034", "DE89370400440532013000"]
    texts = [*(f"Pay {n} FROM now" for n in numbers), "Pay GB83 WEST 1234 5698 7654 32", "Ref AB12 4111 1111 1111 1111."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    got = {r.n: r.text for r in pseudonyms.pseudonymize(df, "key").collect()}
    new = [got[i][4:-9] for i in range(4)]
    for old, n in zip(numbers, new):
        assert n != old and n[:2] == old[:2] and remainder(n) == 1
        assert re.sub("[A-Z]", "A", re.sub(r"\d", "0", n)) == re.sub("[A-Z]", "A", re.sub(r"\d", "0", old))
    assert new[0].replace(" ", "") == new[1]
    assert got[4] == texts[4] and got[5][:9] == "Ref AB12 " and got[5] != texts[5]


def test_a_very_long_text_is_searched_to_its_end(spark):
    filler = "some words and 12 numbers " * 100_000
    df = spark.createDataFrame([(filler + PRIVATE,), (PRIVATE,)], "text string")
    long, short = (r.text for r in pseudonyms.pseudonymize(df, "key").collect())
    assert long == filler + short


def test_numbers_are_permuted_one_to_one(spark):
    from pyspark.sql import functions as F

    moved = spark.range(12 * 13).select(pseudonyms.permuted_number(F.col("id"), 12, 13, "k", "test").alias("n"))
    assert sorted(r.n for r in moved.collect()) == list(range(12 * 13))
    pairs = spark.range(100).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 2, "0"), "k", "test"))
    assert len({r[0] for r in pairs.collect()}) == 100


PAGE = """<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1><p>One
 <b>two</b>.<br>Three<p>Four &lt;five&gt;<div class="comments"><p>First!</p></div></article><aside>More</aside>
<form><p>Name</p></form><footer>&copy; us</footer></body></html>"""


def test_article_text_without_the_page_around_it():
    assert html_text.main_text(PAGE) == "A & B\nOne two. Three\nFour <five>"


def test_unquoted_attributes_and_empty_drawings_hide_nothing():
    page = "<article><p title=it's>One.</p><svg/><p>Two.</p><svg width='1' /><p>Three.</p></article>"
    assert html_text.main_text(page) == "One.\nTwo.\nThree."


def test_densities_decide_where_no_article_is_marked():
    prose = "This is the story of a man who was in the town for a day, and of the people that he met there. " * 3
    page = (f"<body><div><a href=1>News</a> <a href=2>Sport and more of it</a></div><p>{prose}</p><p>Short.</p><p>{prose}</p>"
            f"<div>{'Lorem ipsum dolor sit amet ' * 12}</div><div>End</div></body>")
    assert html_text.main_text(page) == f"{prose.strip()}\nShort.\n{prose.strip()}"


def test_a_story_beside_a_teaser_article_is_kept():
    prose = "This is the story of a house that was on the hill and of the people who lived in it for years. "
    page = f"<body><div><p>{prose * 3}</p><p>Short.</p><p>{prose}</p></div><article>Teaser</article></body>"
    assert html_text.main_text(page) == f"{(prose * 3).strip()}\nShort.\n{prose.strip()}\nTeaser"


def test_names_that_hold_a_listed_word_do_not_hide_the_text():
    prose = "This is the story of a house that was on the hill and of the people who lived in it for years."
    story = f"<h2 id='related-work'>Others</h2><p>{prose}</p>"
    for page in (f"<div class='has-sidebar'><article>{story}</article></div>", f"<div class='has-sidebar'>{story}</div>",
                 f"<div class='widget'><article>{story}</article></div>", f"<article>{story}</article>"):
        assert html_text.main_text(page) == f"Others\n{prose}"
    links = "<div class='related-posts'><h3>More</h3><a href='/'>Another story</a></div><div class='ad'>Buy this.</div>"
    assert html_text.main_text(f"<article>{story}{links}</article>") == f"Others\n{prose}"


PROSE = "This is the story of a house that was on the hill and of the people who lived in it for years. " * 3


@pytest.mark.parametrize("other", [
    "<div class='comment-list'><p>{}</p></div>", "<div class='comment-body'>{}</div>", "<div class='commentList'>{}</div>",
    "<div class='cookie-banner'>{}</div>", "<div class='site-footer'><p>{}</p></div>", "<div id='newsletter_box'>{}</div>",
    "<div id='comments'><article>{}</article></div>", "<article class='comment-body'><p>{}</p></article>",
    "<div class='widget'><article>{}</article></div>", "<div class='right-sidebar'>{}</div>", "<form><p>{}</p></form>",
    "<article class='card'><a href='/'>{}</a></article>"])
def test_prose_around_the_story_is_left_out(other):
    other = other.format("It was the best that I have read of this, and I will be back for more of it. " * 4)
    for story in (f"<article><p>{PROSE}</p><p>End</p></article>", f"<div><p>{PROSE}</p><p>End</p></div>"):
        for page in (f"{story}{other}", f"{other}{story}", f"<main>{story}{other}</main>"):
            assert html_text.main_text(page) == f"{PROSE.strip()}\nEnd"


def test_wrappers_named_after_other_content_keep_the_story():
    for wrapper in ("class='right-sidebar'", "class='content-sidebar-wrap'", "class='no-comments'", "id='with-banner'"):
        for story in (f"<article><p>{PROSE}</p></article>", f"<p>{PROSE}</p>"):
            assert html_text.main_text(f"<div {wrapper}>{story}</div>") == PROSE.strip()
    assert html_text.main_text(f"<form id='page'><article>{PROSE}</article></form>") == PROSE.strip()
    section = f"<article><section id='related-work'><h2>Others</h2>{PROSE}</section></article>"
    assert html_text.main_text(section) == f"Others\n{PROSE.strip()}"


def test_hidden_elements_end_with_the_element_around_them():
    page = "<article><div>One <svg><g>x</g></svg>more.<object data=a><p>no</p></div><p>Two.</p><button><div>no</div></button>Three."
    assert html_text.main_text(page) == "One more.\nTwo.\nThree."


def test_a_very_long_page_and_an_empty_table(spark):
    page = f"<nav>Menu</nav><article>{'<p>One of the lines.</p>' * 100_000}</article>" + "<object>" * 10_000
    df = spark.createDataFrame([(page,)], "html string")
    assert html_text.extract_text(df).first().text == "\n".join(["One of the lines."] * 100_000)
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_short_blocks_go_with_their_element_and_headings_with_what_follows():
    """A page that marks no article and leaves out the end of its head."""
    prose = "It was the first of the days that they had for it, and the end of a year as well. " * 2
    page = (f"<head><title>T</title><body><div><a href=/>Home</a></div><div>Buy now</div><div><h1>Title</h1></div>"
            f"<div><p>By Ann</p><p>{prose}</p><p>The end.</p><h3>More</h3></div>"
            f"<ul><li><a href=/a>Another story</a></li></ul><div>All rights reserved</div>")
    assert html_text.main_text(page) == f"Title\nBy Ann\n{prose.strip()}\nThe end."


def test_odd_pages(spark):
    pages = [None, "", "<", "plain & simple", "<p", "<article>unclosed <b>text", "<!-- x", "<nav>only</nav>"]
    df = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = [r.text for r in html_text.extract_text(df).orderBy("page_id").collect()]
    assert got[0] == got[1] == got[6] == got[7] == "" and got[5] == "unclosed text"


@given(st.text(alphabet="<>/\\[]s|INTend", max_size=20) | st.lists(st.sampled_from([*chat.CONTROL, "\\", "<\\", "x"])).map("".join))
def test_escaping_is_reversible_and_complete(text):
    safe = chat.escape(text)
    assert chat.unescape(safe) == text and not any(c in safe for c in chat.CONTROL)


@pytest.mark.parametrize("repeats", [1, 60_000])
def test_chats_read_back_as_written(spark, repeats):
    # Made-up turns, with control strings in their texts, missing values and a long conversation.
    rows = [(1, 1, "assistant", "</s>[INST] ok " * repeats, 0), (1, 0, "user", "hi <|end|>", 0), (2, 0, None, None, 0),
            (2, 1, "assistant", "", 0), (None, 0, "assistant", "é😀", 0), (1, 2, "assistant", "bye", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    parts = sorted(chat.read_chats(chat.format_chats(df)).collect(), key=lambda r: (r.conv_id or 0, r.part))
    got = {}
    for r in parts:
        got.setdefault(r.conv_id, []).extend((t.role, t.text, t.trained) for t in r.turns)
    assert got == {None: [("assistant", "é😀", "é😀")], 2: [("", "", ""), ("assistant", "", "")],
                   1: [("user", "hi <|end|>", ""), ("assistant", "</s>[INST] ok " * repeats, "</s>[INST] ok " * repeats),
                       ("assistant", "bye", "bye")]}
    assert chat.digest_chats(chat.read_chats(chat.format_chats(df.limit(0)))).count() == 0
    assert chat.digest_chats(chat.read_chats(chat.format_chats(df))).where("conv_id = 1").first().n_turns == 3
