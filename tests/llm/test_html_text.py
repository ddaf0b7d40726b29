import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import jobs
from slotcast.llm.html_text import render
from tests.helpers import get_sample_dir
from tests.llm.made_up_texts import collect_sorted, read_sample_rows

# Synthetic pages, many deliberately malformed, mapped to their expected text.
PAGES = {
    "": "",
    "a <b> b</b>c\n\t<i>d </i> e": "a bc d e",
    "<h1>Head</h2><p>one<p>two<div>three</div>four<br><br>five": "Head\n\none\n\ntwo\n\nthree\nfour\n\nfive",
    "a</p>b</br>c</div></td>d": "a\n\nb\ncd",
    "1 < 2 &amp; 3 &lt;b&gt; &copy &#x1F6A7; &#00000000065; &unknown;": "1 < 2 & 3 <b> © 🚧 A &unknown;",
    '<head><title>T</title><style>p{}</style><script>"</p><b>"</script>shown<!-- <p>no -->': "shown",
    '<a title=\'>\' href=x>link</a><img alt="a>b"> cut <a href="off': "link cut",
    "<p hidden>no<p>yes<span style='DISPLAY: none !important'>no</span><template><p>no</template>": "yes",
    "a<i style='visibility:hidden'>no<b style='visibility:visible'>b</b></i><dialog>no</dialog>": "a b",
    "<b hidden><p>no</b>yes<svg><title/><text>!</text></svg>": "yes!",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<p>code:<pre>\n  x =  1\n\n  y</pre>after": "code:\n\n  x =  1\n\n  y\n\nafter",
    "<textarea>a  &lt;<b></textarea>": "a  <<b>",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><li hidden>no<li>e</ul>": "- a\n  9. b\n  10. c\n      d\n- e",
    "<ol reversed><li>a<li value=7>b<li><ul><li>c</ul></ol>": "3. a\n7. b\n6. - c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quote</blockquote>": "term\n  meaning\nnext\n\n  quote",
    "<table><caption>Cap<tr><th>name<th>n<tr><td>a<td>1000<td>x</table>end": "Cap\nname  n\na     1000  x\n\nend",
    "<table><td>中文<td>a<tr><td>b<br>c<td>d": "中文  a\nb     d\nc",
    "<table><tr><td rowspan=2>r<td colspan=2>long cell<td>x<tr><td>a<td>b<td>y": "r  long cell  x\n   a  b       y",
    "<table>stray<tr><td><table><td>a<td>b<tr><td>cc<td>d</table><td>out</table>": "stray\na   b  out\ncc  d",
    "<select><option>a<option>b</select>c": "a\nb\nc",
    "<ol type=a start=26><li>x<li>y<li type=A>z<li value=0>w</ol>": "z. x\naa. y\nAB. z\n0. w",
    "<ol type=I><li value=1994>x<li type=i>y<li value=4000>z<li type=?>w": "MCMXCIV. x\nmcmxcv. y\n4000. z\n4001. w",
    "<table><tfoot><td>sum<td>3<tbody><td>a<td>3<thead><th>item<th>n": "item  n\na     3\nsum   3",
    "<table><tr><td rowspan=0>r<td>a<tr><td>b<tbody><tr><td>c<td>d": "r  a\n   b\nc  d",
    "Town:<input value=Oslo><input type=SUBMIT value='Go &amp; see'>now": "Town: Oslo Go & see now",
    "a<input type=hidden value=no>b<input type=password value=no>c<input value=no style=visibility:hidden>": "ab c",
}
# ``STYLESHEETS`` maps each stylesheet to the text of ``STYLED_BODY`` that remains visible.
STYLED_BODY = "<body><p class='a b'>one <i id=x class=a>two</i></p><b class=c style='display:inline'>three</b>"
STYLESHEETS = {
    ".b, h1 { DISPLAY : none }": "three",
    "I.a{display:none}": "one\n\nthree",
    ".A{display:none}": "one two\n\nthree",
    "p{visibility:hidden} #x{visibility:visible}": "two\n\nthree",
    "#x{display:block} i.a{display:none}": "one\ntwo\n\nthree",
    "i{display:none} i{display:none;display:inline}": "one two\n\nthree",
    ".c{display:none}": "one two\n\nthree",
    ".c{display:none !important} b.c{display:block}": "one two",
    "@import 'x;{'; /* p{display:none} */ q{content:'}'} #x{display:none": "one\n\nthree",
    "@media print{p{display:none}} p > i, i:hover{display:none}": "one two\n\nthree",
    ".b{display:none} @media (min-width:40em){.b{display:block}}": "one two\n\nthree",
    "#x{display:none} .b>i:first-child{display:inline}": "one two\n\nthree",
    "#x{display:none} .b>em{display:inline}": "one\n\nthree",
    "body{display:none} }} {display:none}": "one two\n\nthree",
}
TAGS = "a b body br caption dd div h1 h2 li ol option p pre select span svg table tbody td tfoot th thead tr ul".split()


def remove_whitespace(text):
    return "".join(text.split())


@pytest.mark.parametrize(("page", "text"), PAGES.items(), ids=range(len(PAGES)))
def test_layout(page, text):
    assert render(page)[1] == text


@pytest.mark.parametrize(
    ("sheet", "text"), STYLESHEETS.items(), ids=range(len(STYLESHEETS))
)
def test_stylesheet_applies_regardless_of_position(sheet, text):
    assert render(f"<style>{sheet}</style>{STYLED_BODY}")[1] == text
    assert render(f"{STYLED_BODY}<style media=Screen>{sheet}</style>")[1] == text


@pytest.mark.parametrize(
    "holder",
    ["<style media=print>{}</style>", "<template><style>{}</style></template>"],
)
def test_ignores_print_and_template_stylesheets(holder):
    assert render(holder.format("p{display:none}") + "<p>shown")[1] == "shown"


def test_css_rule_matching_is_not_quadratic():
    sheet = (
        ".a{display:none}" * 20_000
        + ".b," * 20_000
        + "q{"
        + "display:block;" * 20_000
        + "}"
        + "{" * 20_000
    )
    page = f"<style>{sheet}</style>" + "<i class=a>no</i><i class=b>x</i>" * 20_000
    assert render(page)[1] == "\n".join("x" * 20_000)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=40,
    )
)
def test_malformed_html_never_drops_or_duplicates_words(tags):
    page = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div><b>x",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999999 rowspan=999999>x<tr>",
        "x</i></p>&#" + "9" * 20,
    ],
)
def test_adversarial_page_renders_fully_with_bounded_output_size(unit):
    page = "<table>" + unit * 5000
    text = render(page)[1]
    assert text.count("x") == 5000 and len(text) < 10 * len(page)


def test_extracts_exactly_the_visible_text_of_sample_pages(spark):
    pages = sorted(read_sample_rows("pages", "sf0.01"), key=lambda row: row["page_id"])
    for row, page in zip(
        collect_sorted(jobs.page_texts(spark, get_sample_dir("sf0.01")), "page_id"),
        pages,
        strict=True,
    ):
        head, body = page["html"].split("</head>")
        assert remove_whitespace(row["text"]) == remove_whitespace(
            html.unescape(re.sub(r"<[^>]*>", "", body.replace("<li>", "-")))
        )
        assert remove_whitespace(row["title"]) == remove_whitespace(
            html.unescape(re.search("(?s)<title>(.*)</title>", head)[1])
        )
