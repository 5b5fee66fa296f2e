"""Test parsing HTML into visible text blocks and extracting the main text of held-out pages."""

import html
import re
from random import Random

import pytest

from glucolake.llm import main_text, queries
from glucolake.llm.html_blocks import block_features, parse_page
from tests.llm.support import collect_by_id, random_text, rows, with_conflicting_columns


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f</div>g", ["a bc d e", "f", "g"]),
        ("<div>a<ul><li>b<li>c</ul>d</div>", ["a", "b", "c", "d"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &bogus;", ["<b> &amp; é😀 &bogus;"]),
        (
            '<title>t</title><script>s = "</p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a>b">c<span hidden>d</span><i style="display: none">e</i>f<svg/>g',
            ["cfg"],
        ),
        ("<![bogus[x]]><?php y ?><P>1 < 2</P>", ["1 < 2"]),
        ('<p>a<a href="cut', ["a"]),
        ("<p>a<!-- cut", ["a"]),
        ("<b><p>a</b>b</p>", ["ab"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(11),
)
def test_parses_visible_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_computes_features_for_every_block_of_malformed_html():
    rng = Random(1)
    tags = "a b p li td tr div h1 main article nav form title script html body br hr svg".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{}/>", "<{} class='ad' hidden")
    ]
    fragments += ["text "] * 20 + [
        "<",
        ">",
        "&",
        "&#",
        "&#x",
        "<!",
        "<![",
        "<?",
        "<!--",
        "-->",
        '"',
        "\0",
    ]
    for _ in range(3000):
        page = parse_page("".join(rng.choices(fragments, k=rng.randrange(40))))
        assert len(block_features(page)) == len(page.blocks)


def make_non_semantic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page without semantic markup."""
    rng = Random(seed)
    paragraphs = [
        random_text(rng.choice([2, 30, 60]), 1000 * seed + n) + "."
        for n in range(rng.randint(3, 7))
    ]
    links = "".join(
        f"<p><a href='/'>{random_text(2, rng.random())}</a></p>"
        for _ in range(rng.randint(2, 6))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>{links}</div><div>{body}</div><div>{links}<p>© {random_text(8, -seed)}.</p></div>",
        "\n\n".join(paragraphs),
    )


def test_extracts_main_text_from_held_out_pages_without_semantic_markup(spark):
    pages = [(n, *make_non_semantic_page(n)) for n in range(120)]
    labelled_df = spark.createDataFrame(pages, "n int, html string, main_text string")
    model = main_text.fit_extractor(labelled_df.filter("n < 80"), max_chains=60)
    actual = rows(
        labelled_df.filter("n >= 80").withColumn(
            "text", main_text.extract_main_text(model)
        )
    )
    assert model.converged and all(row["text"] == row["main_text"] for row in actual)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return main_text.fit_extractor(
        main_text.label_from_markup(
            queries.read(spark, sample_dir, "pages"), max_pages=60
        )
    )


def test_model_trained_on_markup_labels_extracts_every_sample_page(
    spark, sample_dir, model
):
    pages_df = queries.read(spark, sample_dir, "pages")
    actual = collect_by_id(queries.extract_page_texts(pages_df, model), "page_id")
    for page in rows(pages_df):
        article = re.sub(
            "</?b>|<br>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?p>|</?h1>", article)
        )
        assert actual[page["page_id"]]["text"] == "\n\n".join(filter(None, blocks))


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"{random_text(12, n)} 😀." for n in range(20_000)]
    long_html = f"<nav><a>home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    input_rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<script>x</script>"),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(input_rows, "page_id bigint, url string, html string")
    )
    actual = rows(queries.extract_page_texts(pages_df, model))
    expected_text = "\n\n".join(paragraphs)
    assert [(row["text"], row["n_chars"]) for row in actual] == [("", 0)] * 3 + [
        (expected_text, len(expected_text))
    ] * 2

    untrained_model = main_text.fit_extractor(
        main_text.label_from_markup(pages_df.limit(0))
    )
    assert queries.extract_page_texts(pages_df.limit(0), untrained_model).isEmpty()
    assert {
        row["text"]
        for row in rows(queries.extract_page_texts(pages_df, untrained_model))
    } == {""}
