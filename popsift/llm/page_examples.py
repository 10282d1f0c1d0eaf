"""A small labelled table of page blocks, from which the main-text classifier learns.

Each page is a list of lines. A line starts with ``+`` if its text belongs to the article and with ``-`` if not. ``{n}``
stands for about n words. All pages are made up.
"""

PAGES = [
    # Marked article, menu and footer around it.
    """
- <nav><ul><li><a>{1}</a></li><li><a>{1}</a></li><li><a>{2}</a></li></ul></nav>
- <div class="ad">{8}</div>
+ <article><h1>{6}</h1>
+ <p>{1}</p>
+ <p>{80}</p><p>{3}</p>
+ <p>{25} <a>{3}</a> {9}</p>
+ <p><a>{5}</a></p>
+ <p>{60}</p></article>
- <footer>{12}</footer>
""",
    # Marked article with foreign matter inside, and text outside that nothing marks.
    """
- <div>{4}</div>
- <div>{30}</div>
- <header><a>{2}</a> {5}</header>
+ <main><h1>{4}</h1><p>{2}</p>
+ <p>{12}</p>
- <aside><p>{35}</p></aside>
+ <p>{2} <a>{1}</a></p><p><a>{2}</a> {2}</p>
+ <p>{40}</p>
- <ul><li><a>{4}</a></li><li><a>{6}</a></li><li><a>{5}</a></li><li><a>{7}</a></li></ul>
- <form>{10}</form></main>
- <section id="comments"><p>{45}</p><p>{8}</p></section>
- <div>{50}</div>
- <p>{6}</p>
""",
    # Short article.
    """
- <div class="menu"><a>{1}</a> <a>{1}</a></div>
+ <article><h1>{2}</h1><p>{3}</p></article>
- <p>{20}</p>
- <footer>{30}</footer>
""",
    # Nothing is marked: length and links decide.
    """
- <div><a>{1}</a> | <a>{1}</a> | <a>{2}</a></div>
- <div><a>{2}</a></div>
+ <h1>{7}</h1>
+ <p>{45}</p>
+ <p>{4}</p>
+ <p>{70}</p>
+ <p>{1}</p><p>{1}</p>
+ <p>{22} <a>{2}</a></p><p>{3} <a>{2}</a> {2}</p><p>{30}</p>
- <div><a>{3}</a></div><div><a>{4}</a></div><div><a>{5}</a></div>
- <div>&copy; {6}</div>
""",
    """
- <table><tr><td><a>{1}</a></td><td><a>{1}</a></td><td><a>{1}</a></td></tr></table>
+ <h2>{5}</h2>
+ <div>{18}</div>
+ <div>{33}</div>
+ <h3>{2}</h3>
+ <div>{26}</div>
- <div><a>{2}</a> {1} <a>{2}</a></div>
- <div>&copy; {4} <a>{1}</a></div>
""",
    # Nothing is marked but what does not belong.
    """
- <div class="navbar">{4} <a>{2}</a></div>
- <div id="cookie-notice">{28}</div>
+ <h1>{8}</h1>
+ <p>{15}</p>
- <div class="sponsored">{40}</div>
+ <p>{9}</p>
+ <p>{55}</p>
- <div class="newsletter">{14}</div>
- <div class="comment-list"><p>{60}</p><p>{5}</p></div>
- <div class="footer">{9}</div>
""",
    """
+ <p>{3}</p>
""",
    """
+ <p>{90}</p>
""",
    """
- <div><a>{1}</a><a>{1}</a></div>
- <div><a>{3}</a></div>
+ <p>{38}</p>
+ <p>{5}</p>
+ <p>{16}</p>
""",
    # An article that quotes links, ends with a short line, and has nothing behind it.
    """
+ <article><p><a>{8}</a></p>
+ <p>{14}</p>
+ <p><a>{2}</a></p>
+ <p>&copy; {3}</p>
+ <p>{2}</p>
+ <p>{30}</p>
+ <p>{7}</p></article>
""",
    """
+ <div class="post-content"><h1>{9}</h1>
- <ul><li><a>{2}</a></li><li><a>{3}</a></li><li><a>{1}</a></li></ul>
+ <h2>{3}</h2><p>{28}</p>
+ <ul><li>{4}</li><li>{2} <a>{2}</a> {1}</li><li>{9}</li></ul>
+ <h2>{2}</h2><p>{5}</p>
- <ul><li><a>{7}</a></li><li><a>{9}</a></li><li><a>{8}</a></li></ul></div>
""",
    """
- <nav><a>{1}</a></nav>
+ <article><h1>{5}</h1><p>{60}</p>
+ <p><a>{4}</a></p><p>{70}</p></article>
- <div><a>{3}</a></div>
""",
    """
- <div class="menu"><a>{1}</a></div>
+ <article><p>{60}</p><p>{20}</p></article>
- <footer><a>{2}</a></footer>
""",
    """
- <div class="menu"><a>{2}</a></div>
+ <p>{50}</p>
+ <p>{20}</p>
- <div class="footer"><a>{1}</a></div>
""",
    # Short unmarked article between menus.
    """
- <div><a>{1}</a></div><div><a>{1}</a></div><div><a>{1}</a></div>
+ <h1>{4}</h1>
+ <div>{12}</div>
+ <div>{8}</div>
- <div><a>{1}</a></div><div><a>{2}</a></div><div>&copy; {5}</div>
""",
    """
- <p><a>{1}</a></p><p><a>{1}</a></p>
+ <h1>{2}</h1>
+ <p>{50}</p>
- <p><a>{1}</a></p><p><a>{3}</a></p>
""",
    """
+ <h1>{3}</h1><p>{6}</p><p>{11}</p>
- <p>&copy; {3}</p>
""",
]
