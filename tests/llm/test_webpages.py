"""Tests for the CRF against brute-force enumeration, and for text extraction on held-out synthetic pages."""

import html
import random
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.webpages.blocks import extract_leaf_blocks
from quoteloom.llm.webpages.crf import LinearChainCRF, fit_crf
from quoteloom.llm.webpages.extraction import (
    extract_main_text,
    extract_pages,
    fit_extractor,
    label_pages_from_markup,
    main_text,
)
from quoteloom.llm.webpages.layouts import generate_synthetic_pages
from tests.llm.corpus import prose

FIRST, SECOND, THIRD, OTHER = (
    prose(count, seed) for seed, count in enumerate((40, 25, 44, 35))
)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"
ARTICLE_HTML = (
    f"<h1>A headline of note</h1><p>{FIRST}<p>{SECOND}</p><h2>Later</h2><p>{THIRD}</p>"
)
COMMENTS_HTML = f"<article><p>{OTHER}</article>" * 30
LAYOUTS = {
    "semantic": f"<header>Site{MENU_HTML}</header><main><article>{ARTICLE_HTML}<aside>{OTHER}</aside></article></main><footer>Us",
    "long comments": f"<article>{ARTICLE_HTML}</article><div id='Comments'>{COMMENTS_HTML}</div>",
    "comments inside": f"<article>{ARTICLE_HTML}<section class='comments'><h3>Replies</h3>{COMMENTS_HTML}</section></article>",
    "named": f"<div id=cookieBar>{OTHER}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div><div id=sidebar><p>{OTHER}",
    "half marked": f"<div class=x1><p>{OTHER}</div><main><article>{ARTICLE_HTML}</article><div class=x2><p>{OTHER}",
    "advert inside": ARTICLE_HTML.replace(
        "<h2>", f"<div class='ad-slot'><p>{OTHER}</div><h2>"
    ),
    "bare": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div><div>&copy; 2024 Example</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Copyright Example Ltd.</table>",
    "form": f"<form><nav>{MENU_HTML}</nav><div id='content'>{ARTICLE_HTML}</div><footer>Example</footer></form>",
    "only the story": ARTICLE_HTML,
}


@pytest.fixture(scope="module", params=["layouts alone", "layouts and a crawl"])
def model(request, spark, sample_dir):
    crawl = label_pages_from_markup(read_corpus_table(spark, sample_dir, "pages"))
    return fit_extractor(
        generate_synthetic_pages(spark).union(
            crawl if "crawl" in request.param else crawl.limit(0)
        )
    )


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in extract_leaf_blocks(page)]


def compute_path_score(crf: LinearChainCRF, sequence: list[list[str]], labels) -> float:
    transition_score = sum(
        crf.transitions[a][b] for a, b in zip([False, *labels], labels)
    )
    return transition_score + sum(
        crf.weights[name]
        for features, label in zip(sequence, labels)
        if label
        for name in features
    )


@pytest.mark.parametrize("length", range(9))
def test_viterbi_finds_highest_scoring_path(length):
    rng = random.Random(length)
    crf = LinearChainCRF(
        {name: rng.gauss() for name in "abcdef"},
        [[rng.gauss(), rng.gauss()] for _ in "ab"],
    )
    sequence = [rng.sample("abcdef", 2) for _ in range(length)]
    best_score = max(
        compute_path_score(crf, sequence, labels)
        for labels in product([False, True], repeat=length)
    )
    assert compute_path_score(crf, sequence, crf.decode(sequence)) == pytest.approx(
        best_score
    )
    assert len(crf.decode(sequence)) == length


def test_training_reproduces_label_sequence_frequencies():
    sequence = [["a"], ["b"]]
    paths = list(product([False, True], repeat=2))
    labels = [
        path for path, count in zip(paths, (40, 10, 5, 45)) for _ in range(count)
    ] + [[True]]
    crf = fit_crf([sequence] * 100 + [[["c"]]], labels, penalty=0)
    exp_scores = np.exp([compute_path_score(crf, sequence, path) for path in paths])
    assert exp_scores / exp_scores.sum() == pytest.approx(
        [0.4, 0.1, 0.05, 0.45], abs=0.01
    )


def test_blocks_contain_only_visible_text():
    page = """<title>T</title><style>p{}</style><script>x="</p><p>no"</script><!-- <p>no --><![odd[ no ]]>
        <p> One&nbsp;&amp;\n<b>t</b>wo<br>&lt;3&#x3e;<span hidden>no<span>no</span>no</span>!</i>
        <p hidden>no<p>Next</div><div>before<div>inner</div>after<button>no</button></div>
        <svg><text>no</text></svg>end<script>no"""
    assert extract_block_texts(page) == [
        "One & two <3>!",
        "Next",
        "before",
        "inner",
        "after",
        "end",
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("""<P TITLE="a > b" alt='<p>'>one</P>""", ["one"]),
        ("<p>1 < 2 <3 </> ok<p class='never closed>lost", ["1 < 2 <3 ok"]),
        ("<p>a<!-->b<!--->c<!-- > --!>d<!-- lost", ["abcd"]),
        ("<p>a<svg/>b<script src='x'/>c<SCRIPT>'</scripts>'</Script >d", ["abcd"]),
        ("<p>a<textarea></p>no</textarea>b", ["ab"]),
        (
            "<p>a <span class=ad>buy <b>now</b></span> b<ins class='adsbygoogle'>buy</ins>",
            ["a b"],
        ),
        (
            "<p>a <span class=ad>never closed<p>b <i hidden>nor this<div>c",
            ["a", "b", "c"],
        ),
        (
            "<p><b class='css-1ad3f'>a</b> <b id='ad9e41'>b</b> <b class='ad-300x250'>buy</b>",
            ["a b"],
        ),
        (
            "<html hidden class=ads><body style='display:none'><p title='hidden'>shown",
            ["shown"],
        ),
    ],
)
def test_markup_edge_cases(page, texts):
    assert extract_block_texts(page) == texts


def test_trailing_slash_in_href_does_not_self_close_link():
    assert "links 3" in extract_leaf_blocks("<a href=/news/>News</a>")[0].features


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<a b='", '<a b="c" ', "<!--", "</", "<?", "<![", "<script>", "<a =", "&a"],
)
def test_long_malformed_markup_parses_in_linear_time(unit):
    start = time.process_time()
    assert extract_block_texts("<p>kept</p>" + unit * 100_000)[0] == "kept"
    assert time.process_time() - start < 10


def test_long_title_is_not_rescanned_for_every_block():
    start = time.process_time()
    assert (
        len(
            extract_leaf_blocks(
                f"<title>{'ab ' * 1_000_000}</title>" + "<p>ab ab ab ac" * 20_000
            )
        )
        == 20_000
    )
    assert time.process_time() - start < 10


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[&#;'\"= ", "p", "a", "div", "li", "script", "hidden", "9" * 5000]
        )
    ).map("".join)
)
def test_arbitrary_markup_yields_normalized_nonempty_blocks(page):
    assert all(
        text == " ".join(text.split()) != "" for text in extract_block_texts(page)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert main_text(model, LAYOUTS[layout]).split("\n") == [
        "A headline of note",
        FIRST,
        SECOND,
        "Later",
        THIRD,
    ]


def test_handles_long_deeply_nested_and_boilerplate_only_pages(model):
    assert main_text(
        model, "<div>" * 20_000 + "<article>" + f"<p>{FIRST}" * 20_000
    ) == "\n".join([FIRST] * 20_000)
    assert (
        main_text(model, f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>")
        == main_text(model, "")
        == ""
    )


def test_precision_and_recall_on_held_out_layouts(spark, model):
    rows = extract_main_text(
        generate_synthetic_pages(spark, 300, seed=1), model
    ).collect()
    expected, predicted = (
        {
            (index, line)
            for index, row in enumerate(rows)
            for line in row[name].split("\n")
        }
        for name in ("main_text", "text")
    )
    assert len(expected & predicted) >= 0.98 * max(len(expected), len(predicted))


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in sorted(read_corpus_table(spark, sample_dir, "pages").collect()):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(map(tuple, extract_pages(spark, sample_dir).collect())) == expected
