"""Labelled web pages to learn main-text extraction from.

Pages are put together from the parts that sites are built of, in varying
layouts, with made-up words. Every text carries a mark for whether it belongs
to the article, so labels are right by construction.
"""

from __future__ import annotations

from random import Random

MAIN, OTHER = "\x01", "\x02"  # first character of each text
PLAIN = "row col block inner clearfix box wrap section-a grid item text large el-7 js-x css-1abc".split()  # names that tell nothing
SYLLABLES = "an be ci da en for ga hi in jo ka le mi no or pe qui ra se ti un ve wi za é ü ó".split()


def labelled_page(seed: int) -> str:
    r = Random(seed)
    words = lambda low, high: " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high)))
    sentence = lambda: words(3, 18).capitalize() + r.choice(".....?!")
    prose = lambda: " ".join(sentence() for _ in range(r.randint(1, 6)))

    def tag(name: str, text: str, names: str = "") -> str:
        """An element; its names are classes or, if they fit, an id, with or without a class that tells nothing."""
        kind = "id" if names and " " not in names and r.random() < 0.4 else "class"
        plain = f' class="{r.choice(PLAIN)}"' if kind == "id" and r.random() < 0.5 or not names and r.random() < 0.1 else ""
        return f"<{name}{f' {kind}="{names}"' if names else ''}{plain}>{text}</{name}>"

    link = lambda text: f'<a href="/{r.randint(1, 999)}">{text}</a>'
    other = lambda low=1, high=6: OTHER + words(low, high)

    def links(names: str = "") -> str:
        return tag("ul", "".join(tag("li", link(other(1, 3))) for _ in range(r.randint(2, 8))), names)

    def within(choices: dict[str, str], text: str) -> str:
        name, names = r.choice([(n, c) for n, all_names in choices.items() for c in all_names.split("|")])
        return tag(name, text, names)

    def menu() -> str:
        return within({"nav": "|menu|site-navigation|pagination|post-navigation", "div": "nav|menu main-menu|breadcrumb|breadcrumbs|navbar|pager|toc", "ul": "menu|nav-links"}, r.choice((links(), " ".join(link(other(1, 2)) for _ in range(4)))))

    def top() -> str:
        return within({"header": "|site-header", "div": "header|masthead|top-bar|site-branding|branding"}, tag(r.choice(("h1", "div", "p")), other(1, 4)) + r.choice(("", menu())))

    def advert() -> str:
        return within({"div": "ad|ads|advert|advertisement|sponsored|promo|banner|ad-slot|adsense", "aside": "ad|promo|advert"}, r.choice((OTHER + prose(), tag("p", OTHER + prose()))))

    def notice() -> str:
        return within({"div": "cookie-notice|cookie consent|cookie-banner|gdpr|notice|alert|newsletter|newsletter-signup|popup modal|overlay|paywall", "section": "notice|newsletter"},
                      tag("p", OTHER + prose()) + r.choice(("", tag("button", other(1, 2)))))

    def side() -> str:
        return within({"aside": "|sidebar|secondary", "div": "sidebar|secondary|widget-area|related|related-posts|widget|share social|sharedaddy|trending|recommended|author-bio"}, tag("h3", other(1, 4)) + r.choice((links(), tag("p", OTHER + prose()))))

    def form() -> str:
        return tag("form", tag("label", other(1, 3)) + "<input name=q>" + tag("button", other(1, 2)), r.choice(("", "search", "search-form", "subscribe", "contact", "commentform")))

    def comments() -> str:
        each = lambda: tag(r.choice(("div", "li")), r.choice(("", tag("b", other(1, 2)))) + tag("p", OTHER + prose()), r.choice(("comment", "comment-body", "reply", "post-message", "")))
        return within({"section": "comments|comment-list|discussion", "div": "comments|comments-area|discussion comments|responses|disqus_thread|respond", "ol": "comment-list|commentlist"}, tag(r.choice(("h2", "h3")), other(1, 5)) + "".join(each() for _ in range(r.randint(1, 6))))

    def foot() -> str:
        return within({"footer": "||site-footer|colophon", "div": "footer|copyright|colophon|site-info|legal"}, r.choice((f"{OTHER}&copy; {words(1, 3)} &middot; {prose()}", tag("p", f"{OTHER}&copy; 2020 {words(1, 4)}") + links())))

    def hidden() -> str:
        name = r.choice(("p", "div", "div", "span", "section"))
        how = r.choice(("hidden", 'style="display:none"', 'style="color: red; display: none;"', 'aria-hidden="true"', 'hidden=""'))
        return f"<{name} {how}>{r.choice((OTHER + prose(), tag('p', OTHER + prose())))}</{name}>"

    def article() -> str:
        parts = [tag(r.choice(("h1", "h1", "h2")), MAIN + words(2, 12))] if r.random() < 0.9 else []
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.75:
                text = MAIN + r.choice((prose, prose, sentence, lambda: words(1, 3)))()
                parts.append(r.choice((tag("p", text), tag("p", text), f"<p>{text}", tag("p", f"<b>{text}</b>"), tag("p", text + " " + link(words(1, 3))))))
            elif kind < 0.83:
                parts.append(tag(r.choice(("h2", "h3")), MAIN + words(1, 8)))
            elif kind < 0.88:
                parts.append(tag(r.choice(("ul", "ol")), "".join(tag("li", MAIN + sentence()) for _ in range(r.randint(2, 5)))))
            elif kind < 0.90:
                parts.append(r.choice((tag("blockquote", MAIN + prose()), tag("pre", MAIN + words(2, 9)), tag("table", tag("tr", tag("td", MAIN + words(1, 4)) * 2)))))
            else:
                parts.append(r.choice((advert, notice, side, form, menu, hidden, hidden, hidden))())
        text = "".join(parts)
        for _ in range(r.choice((1, 1, 2, 3))):  # comments and the like often share the outer elements with the article
            after = r.choice((comments, comments, side, hidden, form))() if r.random() < 0.25 else ""
            text = within({"article": "|||post|hentry", "main": "|content|main", "section": "",
                           "div": "content|primary|article-body|entry-content post|entry-content|post-content|story|article|main|body"}, text + after)
        return text

    around = lambda choices, most: "".join(r.choice(choices)() for _ in range(r.randint(0, most)))
    body = r.choice((top, menu, menu, lambda: ""))() + around((advert, notice, form, menu, side, hidden), 3) + article() \
        + around((side, advert, comments, comments, form, notice, hidden), 3) + r.choice((foot, foot, lambda: ""))()
    for _ in range(r.choice((0, 0, 1, 2))):
        body = tag("div", body, r.choice(("page", "wrapper", "site", "container", "root", "app", *PLAIN)))
    return f"<!DOCTYPE html><html><head><title>{words(1, 5)}</title></head><body>{body}</body></html>"
