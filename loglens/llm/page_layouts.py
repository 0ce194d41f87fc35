"""Invented web pages whose main text is known, to fit a labeller of blocks on.

The pages imitate common layouts: an article among menus, notices, adverts,
forms and comments, with telling tags and class names or without any. Each
word of the main text starts with a private character, which survives parsing.
"""

from __future__ import annotations

import random

MAIN = "\ue000"

# Class names, usual tags and phrases of what surrounds an article.
SURROUNDINGS = {
    "menu": (
        "menu nav navbar navigation topnav main-menu breadcrumb breadcrumbs tabs pagination toc-links",
        "nav nav ul div",
        "Home|About us|Contact|News|Products|Start|Über uns|Kontakt|Accueil|Inicio|Contacto|Next page|Skip to content",
    ),
    "header": (
        "header site-header masthead banner topbar logo branding page-header",
        "header header div",
        "Log in|Sign up|The Daily Page|Anmelden|Se connecter|Iniciar sesión|Search|Your independent source since 1999",
    ),
    "footer": (
        "footer site-footer copyright bottom colophon legal imprint",
        "footer footer div",
        "© 2024 Example Media. All rights reserved.|Privacy policy|Terms of use|Impressum|Datenschutz|Mentions légales|Aviso legal|Powered by",
    ),
    "sidebar": (
        "sidebar aside widget related rail recommended popular trending tags archive read-more",
        "aside aside div section",
        "Related articles|Most read|Popular posts|Archive|Das könnte Sie auch interessieren|Les plus lus|Lo más leído|You may also like",
    ),
    "notice": (
        "cookie cookie-notice cookie-banner consent gdpr notice alert popup modal overlay warning paywall",
        "div div section noscript",
        "We use cookies to improve your experience.|Accept all|Please enable JavaScript to view this page.|Wir verwenden Cookies.|"
        "Nous utilisons des cookies.|Utilizamos cookies.|This site requires a subscription.",
    ),
    "advert": (
        "ad ads advert advertisement sponsor sponsored promo promotion adsbox banner-ad commercial",
        "div div aside ins section",
        "Advertisement|Sponsored|Buy now and save 50%|Anzeige|Publicité|Publicidad|Limited offer, order today!",
    ),
    "form": (
        "form search-form login subscribe newsletter signup contact-form registration poll",
        "form form div",
        "Subscribe to our newsletter|Your e-mail address|Submit|Password|Name|Absenden|Envoyer|Enviar|Leave this field empty",
    ),
    "sharing": (
        "share sharing social social-links buttons follow tools print",
        "div ul section",
        "Share this|Facebook|Twitter|Print|E-mail|Teilen|Partager|Compartir|Follow us",
    ),
    "comments": (
        "comments comment comment-list responses replies discussion disqus reader-comments thread user-comments",
        "section section div ol",
        "Comments|3 comments|Reply|Report|Kommentare|Antworten|Commentaires|Répondre|Comentarios|Great article, thanks!|Posted by anna at 12:30",
    ),
}
# Kinds that often hold whole sentences, and not only phrases and links.
TALKATIVE = {"footer", "notice", "advert", "comments", "sidebar"}
ARTICLE_NAMES = "article content post entry story main main-content post-body entry-content article-body text body-text page-content"
ARTICLE_TAGS = "article article article main div div section td"
NEUTRAL_NAMES = "container wrapper row col inner outer box block module layout page grid clearfix wrap"


class _Page:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.plain = rng.random() < 0.15  # no telling tags or names
        self.syllables = ["".join(rng.choices("bcdfglmnprstv", k=1) + rng.choices("aeiouéü", k=1)) for _ in range(30)]

    def sentences(self, least: int, most: int) -> str:
        rng, out = self.rng, []
        for _ in range(rng.randint(least, most)):
            words = ["".join(rng.choices(self.syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(2, 18))]
            out.append(" ".join(words).capitalize() + rng.choice("....?!"))
        return " ".join(out)

    def paragraph(self) -> str:
        """Mostly sentences, but also what only its place in the page marks as main text."""
        rng, shape = self.rng, self.rng.random()
        if self.plain or shape < 0.65:
            return self.sentences(1, 6)
        if shape < 0.8:
            return self.sentences(1, 1)[: rng.randint(2, 12)].strip() + rng.choice(["", "."])
        if shape < 0.94:
            phrase = rng.choice(rng.choice([phrases for *_, phrases in SURROUNDINGS.values()]).split("|"))
            return phrase if rng.random() < 0.5 else rng.choice(phrase.split()).strip(".") + "."
        words = self.sentences(1, 3).split()
        return rng.choice([" | ", " / ", " - ", " "]).join(words if rng.random() < 0.5 else words[:1] * rng.randint(2, 60))

    def main(self, text: str) -> str:
        words = text.split()
        if self.rng.random() < 0.2:
            at = self.rng.randrange(len(words))
            words[at] = f"<a href=x>{words[at]}</a>" if self.rng.random() < 0.5 else f"<b>{words[at]}</b>"
        return MAIN + " ".join(words)

    def element(self, tag: str, inside: str, names: str = "") -> str:
        rng = self.rng
        if self.plain and tag not in ("p", "li", "ul", "h1", "h2", "td", "tr", "table", "form"):
            tag = "div"
        named = ""
        if self.plain or rng.random() < 0.15:
            named = f' class="{rng.choice(NEUTRAL_NAMES.split())}"' if rng.random() < 0.5 else ""
        elif names and rng.random() < 0.85:
            named = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names.split())}"'
        return f"<{tag}{named}>{inside}</{tag}>"

    def surrounding(self, kind: str) -> str:
        rng = self.rng
        names, tags, phrases = SURROUNDINGS[kind]
        parts = []
        for _ in range(rng.randint(1, 7)):
            text = rng.choice(phrases.split("|")) if rng.random() < 0.6 else self.sentences(1, 1)[: rng.randint(6, 30)]
            if kind in TALKATIVE and not self.plain and rng.random() < 0.5:
                text = self.sentences(1, 4)
            elif rng.random() < 0.75:
                text = f'<a href="/">{text}</a>'
            parts.append(text)
        shape = rng.random()
        if shape < 0.4:
            inside = "<ul>" + "".join(f"<li>{part}</li>" for part in parts) + "</ul>"
        elif shape < 0.75:
            inside = "".join(self.element(rng.choice(["p", "p", "div", "h3"]), part, names) for part in parts)
        else:
            inside = parts[0] if kind != "menu" else " | ".join(parts)
        return self.element(rng.choice(tags.split()), inside, names)

    def article(self) -> str:
        rng = self.rng
        parts = [self.element("h1", self.main(self.paragraph()))] if rng.random() < 0.9 else []
        if parts and rng.random() < 0.2:
            parts = [self.element("header", parts[0])]
        for _ in range(rng.choice([0, 1, 2, 4, 8, 15])):
            shape = rng.random()
            if shape < 0.62:
                parts.append(f"<p>{self.main(self.paragraph())}" + rng.choice(["</p>", "</p>", "</p>", "<br>"]))
            elif shape < 0.7:
                parts.append(self.element("h2", self.main(self.sentences(1, 1)[:40])))
            elif shape < 0.8:
                parts.append("<ul>" + "".join(f"<li>{self.main(self.paragraph())}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
            elif shape < 0.85:
                cells = "".join(f"<td>{self.main(self.sentences(1, 1)[:12])}</td>" for _ in range(rng.randint(2, 4)))
                parts.append(f"<table><tr>{cells}</tr></table>")
            elif shape < 0.9:
                parts.append(self.element(rng.choice(["blockquote", "pre", "figcaption"]), self.main(self.sentences(1, 3))))
            else:
                parts.append(self.surrounding(rng.choice(["advert", "sidebar", "form", "sharing", "notice"])))
        if not self.plain and rng.random() < 0.08:  # one paragraph over and over
            parts += [f"<p>{self.main(self.paragraph())}</p>"] * rng.choice([2, 5, 20, 120])
        if not parts:
            parts = [f"<p>{self.main(self.sentences(2, 5))}</p>"]
        if rng.random() < 0.2:
            parts.append(self.surrounding(rng.choice(["comments", "sharing", "sidebar", "form"])))
        return self.element(rng.choice(ARTICLE_TAGS.split()), "".join(parts), ARTICLE_NAMES)


def invented_page(seed: int) -> str:
    """One page as HTML; each run of main text in it starts with ``MAIN``."""
    rng = random.Random(seed)
    page = _Page(rng)
    before = rng.choices(["menu", "menu", "header", "notice", "advert", "form", "sidebar"], k=rng.randint(0, 4))
    after = rng.choices(["footer", "footer", "comments", "sidebar", "sharing", "notice", "advert", "form", "menu"], k=rng.randint(0, 5))
    body = page.article()
    if rng.random() < 0.4:
        body = page.element("div", body + (page.surrounding("sidebar") if rng.random() < 0.4 else ""), NEUTRAL_NAMES)
    return f"<html><body>{''.join(map(page.surrounding, before))}{body}{''.join(map(page.surrounding, after))}</body></html>"
