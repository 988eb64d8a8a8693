"""Test main-text extraction on pages outside the decision tree's training set. The inline pages are synthetic."""

import html
import re

import pytest
from pyspark.ml.functions import array_to_vector

from cohortvalue.errors import InputError
from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm import html_text
from cohortvalue.llm.kernels.html_blocks import split_blocks
from cohortvalue.llm.kernels.page_outline import compute_block_contexts
from cohortvalue.llm.labelled_pages import generate_labelled_pages
from cohortvalue.llm.queries import main_text_extraction
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    generate_text,
    read_rows,
)
from tests.support import assert_rows, get_physical_plan

FIRST = generate_text(45, 1)
SECOND = generate_text(70, 2)
CHATTER = generate_text(55, 3)
ARTICLE_HTML = f"<h1>A quiet day</h1><p>{FIRST}<p>Then rain.<p>{SECOND}</p>"
ARTICLE_TEXT = f"A quiet day\n{FIRST}\nThen rain.\n{SECOND}"
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>All news</a></ul>"

OPENING = f"<h1>A quiet day</h1><p>{FIRST}"
REPLY = f"<div><div>Ada, 3 May 2031</div><p>{CHATTER}</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{ARTICLE_HTML}</main><aside>{CHATTER}</aside>",
    "comments": f"<article>{ARTICLE_HTML}</article><section id=comments><article><p>{CHATTER}</article></section>",
    "unmarked surroundings": f"<div class=x1>{CHATTER}</div><article>{ARTICLE_HTML}</article><div>{CHATTER}</div>",
    "classes": f"<div class='cookieBanner'>{CHATTER}</div><div class=post-body>{ARTICLE_HTML}</div><div id=footer>© Us</div>",
    "no markers": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}</table><center><a href=#>Top</a></center><div>© 1999 Us</div>",
    "inner furniture": f"<article><div class=ad>{CHATTER}</div>{ARTICLE_HTML}<form>Your name<input></form>{LINKS}</article>",
    "article header": f"<article><header><h1>A quiet day</h1></header>{ARTICLE_HTML.partition('</h1>')[2]}</article>",
    "inside a form": f"<body class=sidebar><form><div class=has-sidebar><article>{ARTICLE_HTML}</article></div></form>",
    "article in main": f"<main><p>{CHATTER}<article>{ARTICLE_HTML}</article><div>{CHATTER}</div></main>",
    "reply as article": f"<main>{ARTICLE_HTML}</main><article><h3>A reader</h3>{CHATTER}</article>",
    "layout wrapper": f"<div class=sidebar-left><article>{ARTICLE_HTML}</article><div>{CHATTER}</div></div>",
    "main role": f"<div class=sidebar-right><div role='main'>{ARTICLE_HTML}</div><div>{CHATTER}</div></div>",
    "state labels": f"<article class='post comments-open ad-free'>{ARTICLE_HTML}<div class=comments>{CHATTER}</div></article>",
    "compound labels": f"<div class=page-with-sidebar>{ARTICLE_HTML}<div class=sidebar-with-tabs>{CHATTER}</div></div>",
    "hidden": f"<article>{ARTICLE_HTML}<p hidden>{CHATTER}<div style='display: none'>{CHATTER}</div></article>",
    "slug around": f"<main><section id='binary-search'>{ARTICLE_HTML}</section></main>",
    "sidebar wrapper": f"<div class='content-sidebar-wrap'><div class='post'>{ARTICLE_HTML}</div><div>{LINKS}</div></div>",
    "form around": f"<form><div id='content'>{ARTICLE_HTML}</div></form>",
    "slug inside": f"<article>{OPENING}<section id='social-history'><p>Then rain.<p>{SECOND}</section></article>",
    "slug on a heading": f"<article>{OPENING}<h2 id='related-work'>Then rain.</h2><p>{SECOND}</article>",
    "linked headline": f"<article>{ARTICLE_HTML.replace('A quiet day', '<a href=/day>A quiet day</a>')}</article>",
    "comment list": f"<main>{ARTICLE_HTML}<ol class='commentlist'><li><p>{CHATTER}<li><p>{CHATTER}</ol></main>",
    "nested replies": f"<article>{ARTICLE_HTML}<section><h2>Comments</h2><article><p>{CHATTER}</article></section></article>",
    "unmarked replies": f"<div>{ARTICLE_HTML}<div>{REPLY}{REPLY}</div></div>",
    "replies under a heading": f"<div>{ARTICLE_HTML}<h3>2 Comments</h3><div><p>{CHATTER}</div><div>{CHATTER}</div></div>",
    "no paragraph tags": f"<div><h2>A quiet day</h2><div>{FIRST}</div><p>Then rain.<div>{SECOND}</div>{LINKS}</div>",
    "replies beside": f"<div>{ARTICLE_HTML}</div><div><div><p>{CHATTER}</div><div><p>{CHATTER}</div></div>",
}

# Full-page templates, written independently of the training pages. {n} expands to n words of boilerplate,
# and {-n} to n words of main text.
SITES = [
    """<header class=top><a href=/>{2}</a><nav><a href=/a>{1}</a> <a href=/b>{1}</a> <a href=/c>{2}</a></nav></header>
    <div class=cookie-bar><p>{25} <a href=/p>{2}</a></div><main><article><header><h1>{-7}</h1></header><p>{-40}
    <figure><img src=x><figcaption>{-9}</figcaption></figure><p>{-65}<aside><a href=/ad>{8}</a></aside><h2>{-3}</h2>
    <p>{-30}<blockquote>{-18}</blockquote><p>{-6}</article><section class=related><h2>{2}</h2><ul><li><a href=/1>{6}</a>
    <li><a href=/2>{8}</a></ul></section></main><footer><p>{14}</p><a href=/i>{1}</a></footer>""",
    """<div id=page><div id=header><h1><a href=/>{2}</a></h1></div><ul class=menu><li><a href=/>{1}</a>
    <li><a href=/x>{1}</a></ul><div id=primary><div class="post hentry"><h2>{-5}</h2><div class=entry><p>{-55}<p>{-22}
    <pre>{-8}</pre><p>{-47}</div></div><div id=comments><ol><li><div><a href=/u>{1}</a> {3}</div><p>{28}
    <li><div><a href=/v>{2}</a> {3}</div><p>{9}</ol></div></div><div id=sidebar><h3>{1}</h3><p>{33}<h3>{1}</h3>
    <ul><li><a href=/m>{2}</a></ul></div></div>""",
    """<nav class=toc><ul><li><a href=#a>{2}</a><li><a href=#b>{3}</a><li><a href=#c>{1}</a></ul></nav><div role=main>
    <section id=search-options><h1>{-2}</h1><p>{-26}<ul><li>{-5}<li>{-11}</ul><section id=sharing-files><h2>{-2}</h2>
    <p>{-38}<table><tr><td>{-1}<td>{-4}</table><p>{-19}</section></section></div>
    <footer><a href=/n>{1}</a><p>{6}</footer>""",
]


@pytest.fixture(scope="module")
def tree(spark):
    return html_text.fit_block_tree(html_text.builtin_labelled_blocks(spark))


def make_pages(spark, rows):
    return create_literal_table(spark, rows, "name string, html string")


def test_extracts_sample_articles_without_shuffle(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "pages"):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    result = main_text_extraction(spark, data_dir)
    assert_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


def test_extracts_same_article_across_layouts(spark, tree):
    actual = html_text.extract_main_text(
        make_pages(spark, LAYOUTS.items()), tree
    ).collect()
    assert {row.name: row.text for row in actual} == dict.fromkeys(
        LAYOUTS, ARTICLE_TEXT
    )


def without_hints(markup):
    generic_markup = re.sub(
        r"<(/?)(?:header|footer|nav|main|article|section|aside)\b", r"<\1div", markup
    )
    return re.sub(r' (?:class|id|role)=(?:"[^"]*"|[^\s>]+)', "", generic_markup)


@pytest.mark.parametrize(
    "rewrite", [str, without_hints], ids=["as written", "without hints"]
)
def test_block_precision_and_recall_on_unseen_sites(spark, tree, rewrite):
    def fill_placeholder(match):
        return generate_text(int(match[2]), match.start()).replace(
            "w", "W" if match[1] else "w"
        )

    sites = [
        ("", rewrite(re.sub(r"{(-?)(\d+)}", fill_placeholder, site))) for site in SITES
    ]
    expected = {
        block.text
        for _, site in sites
        for block in split_blocks(site).blocks
        if block.text.isupper()
    }
    extracted = html_text.extract_main_text(make_pages(spark, sites), tree)
    actual = {line for row in extracted.collect() for line in row.text.split("\n")}
    precision = len(actual & expected) / len(actual)
    recall = len(actual & expected) / len(expected)
    assert precision >= 0.95 and recall >= 0.95, (precision, recall)


def test_tree_uses_word_link_and_neighbour_features_and_matches_mllib(spark, tree):
    n_block_features = len(html_text.OWN_FEATURES)
    assert all(tree.model.featureImportances[i] > 0 for i in (0, 1))
    assert tree.model.featureImportances.toArray()[n_block_features:].sum() > 0

    held_out = generate_labelled_pages(40, seed=1)
    rows = []
    for page_id, (markup, _) in enumerate(held_out):
        page = split_blocks(markup)
        shallow_features = [
            (0, 0),
            *((block.words, block.link_density) for block in page.blocks),
            (0, 0),
        ]
        for i, (block, context) in enumerate(
            zip(page.blocks, compute_block_contexts(page))
        ):
            features = [
                *shallow_features[i + 1],
                *context,
                *shallow_features[i],
                *shallow_features[i + 2],
            ]
            rows.append((str(page_id), i, block.text, list(map(float, features))))
    blocks = create_literal_table(
        spark, rows, "name string, number int, text string, values array<double>"
    )
    predictions = tree.model.transform(
        blocks.withColumn("features", array_to_vector("values"))
    )
    main_blocks = sorted(predictions.filter("prediction = 1").collect())
    expected = {
        str(page_id): "\n".join(
            row.text for row in main_blocks if row.name == str(page_id)
        )
        for page_id in range(len(held_out))
    }
    actual = html_text.extract_main_text(
        make_pages(spark, zip(expected, (markup for markup, _ in held_out))), tree
    )
    assert_rows(actual.select("name", "text"), expected.items())
    assert sum(
        text == main_text for text, (_, main_text) in zip(expected.values(), held_out)
    ) >= 0.8 * len(held_out)


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<P>a&nbsp;&amp;amp;\n\tb<BR/>c&#x41;&eacute; <b>d</b>e</P>",
            ["a &amp; b cAé de"],
        ),
        ("a < b <3 <p title='x>y' data=\"<p>\">c", ["a < b <3", "c"]),
        ("<script>if (a<b) '</p><p>'</SCRIPT >a<!-- <p>b -->c<style>p{}", ["ac"]),
        (
            "<?xml?><!DOCTYPE x><title>t</title></div></span>a<svg/><svg><text>b</text></svg>c<p",
            ["ac"],
        ),
        ("&lt;p&gt;a<!-- never closed <p>b", ["<p>a"]),
        ("&#" + "0" * 9000 + "65;&#" + "9" * 9000 + ";", ["A�"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a b='" * 50_000, ["deep"]),
    ],
    ids=[
        "references",
        "brackets",
        "raw text",
        "stray tags",
        "open comment",
        "long numbers",
        "deep and broken",
    ],
)
def test_malformed_markup(markup, texts):
    assert [block.text for block in split_blocks(markup).blocks] == texts


def test_handles_edge_case_pages(spark, tree):
    long_page = f"<article>{f'<p>{FIRST}' * 8000}"
    rows = [(None, None), ("empty", ""), ("menu", LINKS), ("menu", LINKS)]
    rows += [("no story", f"<article></article>{CHATTER}")]
    result = html_text.extract_main_text(
        add_conflicting_columns(
            make_pages(spark, [*rows, ("long", long_page)]), "text"
        ),
        tree,
    )
    assert_rows(
        result.select("name", "text"),
        [*((name, "") for name, _ in rows), ("long", "\n".join([FIRST] * 8000))],
    )
    assert_extra_columns_preserved(result)
    assert html_text.extract_main_text(make_pages(spark, []), tree).isEmpty()


def test_tree_learns_from_neighbouring_blocks_in_labelled_pages(spark):
    def make_page(seed):
        main_text = generate_text(4, seed)
        boilerplate = generate_text(4, seed + 100)
        return (
            f"<p><a href=/>Quote of the day</a><p>{main_text}<p>{boilerplate}<p>{boilerplate}",
            main_text,
        )

    labelled = html_text.label_blocks(
        create_literal_table(
            spark, map(make_page, range(3)), "html string, main_text string"
        )
    )
    custom_tree, (markup, expected) = html_text.fit_block_tree(labelled), make_page(9)
    assert (
        html_text.extract_main_text(make_pages(spark, [("", markup)]), custom_tree)
        .first()
        .text
        == expected
    )
    with pytest.raises(InputError):
        html_text.fit_block_tree(labelled.limit(0))
