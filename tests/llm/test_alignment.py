"""Test tree alignment on synthetic pages against a naive reference implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.alignment import align
from emberline.llm.dom import Tree, parse

MARKUP = st.recursive(
    st.sampled_from(
        [f"<{tag}>{text}</{tag}>" for tag in ("p", "h2") for text in "abcdef"]
    ),
    lambda children: st.builds(
        lambda tag, inner: f"<{tag}>{''.join(inner)}</{tag}>",
        st.sampled_from(["div", "section"]),
        st.lists(children, max_size=5),
    ),
    max_leaves=12,
)
PAGES = st.lists(MARKUP, max_size=6).map(lambda parts: parse("".join(parts))[0])


def max_alignment_weight(
    page: Tree, template: Tree, node: int = 0, slot: int = 0
) -> int:
    if page.labels[node] != template.labels[slot]:
        return 0
    child_slots = template.children()[slot]
    row = [0] * (len(child_slots) + 1)
    for child in page.children()[node]:
        prev_row, row = row, [0]
        for j, child_slot in enumerate(child_slots):
            match_weight = prev_row[j] + max_alignment_weight(
                page, template, child, child_slot
            )
            row.append(max(match_weight, prev_row[j + 1], row[-1]))
    return row[-1] + 1 + (page.digests[node] == template.digests[slot] != 0)


def get_matching_texts(html: str, template_html: str) -> list[str]:
    """Return the page texts that align with identical text in the template."""
    (page, texts), (template, template_texts) = parse(html), parse(template_html)
    alignment = align(page, template)
    return [
        text
        for node, text in texts.items()
        if template_texts.get(alignment.get(node)) == text
    ]


@settings(max_examples=200, deadline=None)
@given(PAGES, PAGES)
def test_alignment_is_valid_and_has_maximum_weight(page, template):
    alignment = align(page, template)
    slots = [alignment[node] for node in sorted(alignment)]
    assert slots == sorted(set(slots))
    for node, slot in alignment.items():
        assert page.labels[node] == template.labels[slot]
        assert alignment[page.parents[node]] == template.parents[slot]
    digest_matches = sum(
        page.digests[node] == template.digests[slot] != 0
        for node, slot in alignment.items()
    )
    assert len(alignment) + digest_matches == max_alignment_weight(page, template)


def test_finds_template_text_among_thousands_of_siblings():
    siblings = "".join(f"<p>block {number}" for number in range(3000))
    assert get_matching_texts(
        f"{siblings}<p>Advert{siblings}", "<p>one<p>Advert<p>two"
    ) == ["Advert"]


def test_aligns_wide_pages_with_insertions():
    lines = [f"line {number}" for number in range(4000)]
    page = "".join(
        f"<p>{line}" + "<h2>new</h2>" * (n % 7 == 0) for n, line in enumerate(lines)
    )
    template = (
        "<h3>old</h3>" * 900 + "".join(f"<p>{line}" for line in lines) + "<h3>old</h3>"
    )
    assert get_matching_texts(page, template) == lines


def test_disjoint_wide_pages_match_only_at_root():
    assert align(parse("<h2>a</h2>" * 3000)[0], parse("<h3>b</h3>" * 2000)[0]) == {0: 0}


def test_aligns_deeply_nested_pages_with_different_leaves():
    assert get_matching_texts("<div>" * 5000 + "<p>a<p>b", "<div>" * 5000 + "<p>b") == [
        "b"
    ]
