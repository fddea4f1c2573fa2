import random

from stocklens.operators import html
from stocklens.operators.html import Field, compile_selector, extract_values, parse_html, select


def texts(markup, selector):
    return [el.text() for el in select(parse_html(markup), compile_selector(selector))]


def test_class_tokens_and_descendants():
    markup = ('<div class="a b"><span class="price x">1</span></div>'
              '<span class="pricey">2</span><p><span class="price">3</span></p>')
    assert texts(markup, "span.price") == ["1", "3"]
    assert texts(markup, ".a .price") == ["1"]
    assert texts(markup, "div.b.a span") == ["1"]


def test_entities_and_text_of_descendants():
    markup = '<span class="price"> 17,49&nbsp;<b>TL</b> &amp; more</span>'
    assert texts(markup, "span.price") == [" 17,49 TL & more"]


def test_unclosed_cells_are_closed_like_a_browser():
    markup = ('<table><tr class="values-tr"><td class="qty-available">5<td class="requestedPackageStatus">'
              '<span class="availability-flag">ok</span></tr><tr class="values-tr"><td class="qty-available">6'
              '</table>')
    assert texts(markup, "tr.values-tr td.qty-available") == ["5", "6"]
    assert texts(markup, "td.requestedPackageStatus .availability-flag") == ["ok"]


def test_stray_end_tags_in_a_cell_leave_the_table_open():
    markup = ('<div><span><table><tr class="values-tr"><td class="qty-available">5</div></span></td>'
              '<td class="requestedPackageStatus">ok</p></td></tr><tr class="values-tr">'
              '<td class="qty-available">6</td></tr></table></span></div>')
    assert texts(markup, "tr.values-tr td.qty-available") == ["5", "6"]
    assert texts(markup, "tr.values-tr td.requestedPackageStatus") == ["ok"]


def test_script_content_does_not_close_elements():
    markup = '<p class="x">a<script>if (a < b) { document.write("</p>") }</script>b</p>'
    assert texts(markup, "p.x")[0].endswith("b")


def test_attribute_selectors():
    markup = ('<span class="availability-flag" style="color:#339C76">G</span>'
              '<span class="availability-flag" style="color: #339C76">H</span>'
              '<input data-testid="PDSQuantity" value=" 3 "><input data-testid="Other" value="9">')
    assert texts(markup, "span.availability-flag[style='color:#339C76']") == ["G"]
    values = extract_values(markup, (Field("q", "attr", "input[data-testid=PDSQuantity]", attr="value"),))
    assert values == {"q": " 3 "}


def test_missing_differs_from_empty():
    fields = (Field("t", "text", "span.flag"), Field("e", "exists", "tr#marker"),
              Field("n", "count", "span.flag"), Field("a", "attr", "input", attr="value"))
    assert extract_values("<div></div><input>", fields) == {"t": None, "e": False, "n": 0, "a": None}
    assert extract_values('<span class="flag"></span><table><tr id="marker"></tr></table><input value="">',
                          fields) == {"t": "", "e": True, "n": 1, "a": ""}


def test_rows_evaluate_sub_fields_per_match():
    fields = (Field("rows", "rows", "tr.r", fields=(Field("q", "text", "td.q"), Field("f", "text", "td.f span"))),)
    markup = ('<table><tr class="r"><td class="q">1</td><td class="f"><span>A</span></td></tr>'
              '<tr class="r"><td class="q">2</td></tr></table>')
    assert extract_values(markup, fields) == {"rows": [{"q": "1", "f": "A"}, {"q": "2", "f": None}]}


def test_tables_close_over_open_cells():
    """The last cell is left open; what follows the table isn't part of it."""
    markup = '<table><tr><td class="q">12</table>Footer text<p class="q">after</p>'
    assert texts(markup, ".q") == ["12", "after"]
    inner = '<table><tr><td class="q">a<table><tr><td>b</table>c</td><td class="q">d</table><i class="q">e</i>'
    assert texts(inner, ".q") == ["abc", "d", "e"]
    assert texts('<table><tr><td class="q">12</div></p> pieces</td></tr></table>', ".q") == ["12 pieces"]


def test_broken_markup_never_raises():
    for markup in ["", "<", "<<<>>>", "<div", "</td></tr>text", "<a href='x>broken</a>", "&#xZZ;"]:
        parse_html(markup)
    assert extract_values(None, (Field("t", "text", "p"),)) == {"t": None}


def test_well_formed_pages_need_no_slower_parser(monkeypatch):
    monkeypatch.setattr(html.HTMLParser, "feed", lambda *_: 1 / 0)
    markup = ('<!DOCTYPE html><html><head><title>A &amp; B</title><script>if (a < b) { x("<p>") }</script></head><body><!-- > -->'
              '<input disabled value=3 /><p class="x">1<br/>2<p CLASS=\'x y\'>a &lt; b</p></body></html>\n')
    assert texts(markup, "p.x") == ["12", "a < b"]
    assert parse_html(markup).text() == 'A & Bif (a < b) { x("<p>") }12a < b\n'


def test_both_ways_of_reading_give_the_same_tree(monkeypatch):
    """Pages of pieces in random order, most of them broken on purpose."""
    pieces = ["<", ">", '"', "'", "/", "=", " ", "\x0b", "&", "&lt", "&amp;", "<!--", "-->", "<p>", "</p>", "<td>", "</td>", "<table>", "</table>", "<tr>",
              "<script>", "</script>", "</script >", "<script/>", "<title>", "</title>", "a=b", "<br/>", "<li>", "<a href=x/>", "<!DOCTYPE html>", "<?x?>",
              '<b A="1" a=2>', '<div class="price x">', "</div>", "\x00", "<i k='v'l=w>", "<![CDATA[x]]>", "</", "text"]
    draw = random.Random(5)
    pages = ["".join(draw.choices(pieces, k=draw.randrange(1, 20))) for _ in range(3000)]

    def trees():
        return [[(el.tag, el.attrs, el.text(), el.parent.tag) for el in select(parse_html(page), compile_selector("*"))] for page in pages]

    found = trees()
    monkeypatch.setattr(html._TreeBuilder, "read_plain", lambda *_: 0)
    assert found == trees()
