"""A small labelled table of text blocks, as pages made up for training.

Elements whose own text belongs to the article carry the attribute ``data-text``.
"""

PAGES = [
    # Semantic elements.
    """<header><a href=/>Daily Post</a><p>News and views since 1990</p></header>
    <nav><ul><li><a href=/a>World</a><li><a href=/b>Sport</a><li><a href=/c>Money</a></ul></nav>
    <div class="ad">Buy two pairs of shoes and get the third one for free, only this week in our shops.</div>
    <article><h1 data-text>Bridge opens</h1><p data-text>The new bridge opened on Monday after four years
    of work, and hundreds of people walked across it before the first bus.</p><p data-text>Traffic was calm.</p>
    <p data-text>Rain.</p><aside><a href=/d>More about bridges</a></aside><p data-text>The mayor said that
    <a href=/m>the old bridge</a> stays open for bicycles until the end of next year.</p>
    <p data-text><a href=/x>See the full report</a></p></article>
    <section class="comments"><p>I walked over it too and it was very windy up there, take a hat with you.</p>
    <p>Great.</p></section>
    <form><p>Your name and your opinion, please keep it short and friendly.</p><label>Mail</label></form>
    <footer>Copyright Daily Post. All rights reserved. Do not copy any part of this site.</footer>""",
    # Classes and ids only.
    """<div id="menu"><a href=/>Home</a> <a href=/k>Kitchen</a></div>
    <div class="cookie-notice">We use cookies to make this site better and to show offers you may like.</div>
    <div class="post-content"><h2 data-text>Plain bread</h2><div data-text>Mix flour, water, salt and yeast,
    and leave the dough in a warm place for three hours.</div><div data-text>Bake.</div>
    <div data-text>Let it cool.</div><ul><li data-text>500 g flour</li><li data-text>10 g salt</li></ul></div>
    <div class="sidebar"><p>Our cook has written four books about bread, and all of them are in the shop.</p>
    <a href=/s>Shop</a></div><div class="footer"><p>Imprint</p></div>""",
    # No hints: long blocks with few links are text, and so are short ones between them.
    """<div><a href=/>Start</a></div><div><a href=/1>One</a> <a href=/2>Two</a> <a href=/3>Three</a></div>
    <div data-text>When the river rises in spring, the fields on both sides turn into a lake that birds love.</div>
    <div data-text>Cranes come first, and they stay until the water has gone back to its bed in early summer.</div>
    <div data-text>Then it is quiet.</div>
    <div data-text>In autumn the same birds return for a few days, but they hardly ever stay for the night.</div>
    <div><a href=/next>Next page</a></div><div>Contact us</div><div><a href=/i>Imprint</a></div>""",
    """<table><tr><td><a href=/>Index</a><td><a href=/n>New</a></table><p data-text>The engine has two pistons that
    share one chamber, which makes it short, light and rather loud at high speed.</p><p data-text>Few were built, and
    most of those that were are now in museums or in the sheds of patient people.</p>
    <p>Top</p><p><a href=/b>Back to the list of all engines</a></p>""",
    """<main><h1 data-text>Notes</h1><p data-text>Short.</p><p data-text>Also short.</p>
    <p data-text><a href=/q>A link alone</a></p></main><footer><p>Made with care by a small team that likes
    to write long lines at the very end of each page.</p></footer>""",
    # Long texts that are not the article, far from any links.
    """<div class="advert">Our garden chairs last for thirty years in rain and snow, fold flat in a second, and come
    in nine colours that match every lawn, wall and hedge you can think of, so order now.</div>
    <article><p data-text>Snails like the damp.</p></article>
    <div class="comments"><p>In my garden there were hardly any snails this year, and I think that the ducks of our
    neighbours have a lot to do with it, because they come over every morning at six.</p>
    <p>We tried beer traps, copper tape and coffee, and in the end only patience and a torch helped us at all.</p></div>
    <aside><p>This text is part of a series on small animals that began in March and will go on until we run out of
    animals, readers or paper, whichever comes first in the next few years.</p></aside>
    <footer><p>All texts on this site belong to their authors. Prices include tax. Pictures may differ from the goods,
    and we answer letters within ten working days, holidays in our state not counted.</p></footer>""",
    # The whole page in a form, and in an element whose name is that of an extra.
    """<body class="no-sidebar"><form id="page-form"><div class="menu"><a href=/>Home</a> <a href=/t>Tides</a></div>
    <div><a href=/1>Maps</a> <a href=/2>Ports</a></div>
    <div data-text>At low tide the path to the island is dry for about three hours, and carts can use it as well.</div>
    <div data-text>Watch the clock.</div>
    <div data-text>Those who are late have to wait in a hut on poles until the water has gone down again.</div>
    <div><a href=/next>Next island</a></div><div class="footer"><p>Printed and sent by the harbour office, which is
    open on every day of the week but Monday.</p></div></form></body>""",
    """<div class="widget"><nav><a href=/>Start</a></nav><article><h1 data-text>Moss</h1><p data-text>Moss has no roots
    and drinks with its leaves.</p><p data-text>It is old.</p></article><div class="comments"><article><p>My roof is
    full of it, and I have come to like the colour in winter when all else is grey.</p></article></div></div>""",
]
