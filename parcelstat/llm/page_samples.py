"""Pages made up to teach which blocks of a page are its main text: blocks inside an element marked ``data-main`` are."""

#: Layouts; {} stands for a sentence.
LAYOUTS = (
    '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul></nav><div class="ad">{}</div><article data-main><h1>{}</h1><p>{} {}<p>{}<p>{} {} {}</p></article><footer>&copy; site.example &middot; {}</footer>',
    '<header><a href="/">Site</a><form><label>Search</label><input></form></header><main><article data-main><h1>{}</h1><p>{} {} {}</p><h2>{}</h2><p>{} {}</p></article><aside class="related"><h3>Related</h3><ul><li><a href="/1">{}</a></li><li><a href="/2">{}</a></li></ul></aside></main><footer><p>Terms and privacy. {}</p></footer>',
    '<div id="top"><div class="menu"><a href="/a">Sport</a> <a href="/b">Travel</a> <a href="/c">Money</a></div></div><div class="cookie-notice"><p>We use cookies. {}</p><button>Accept</button></div><div class="content" data-main><h1>{}</h1><p>{} {}</p><p>{}</p><ul><li>{}</li><li>{}</li></ul></div><div class="comments"><h3>Comments</h3><p>{}</p><p>{} {}</p></div><div class="footer">&copy; 2020 Site</div>',
    '<div class="header">Site</div><div class="sidebar"><h4>Popular</h4><p>{}</p><p><a href="/p">{}</a></p></div><div class="post" data-main><h1>{}</h1><p>{} {} {}</p><blockquote>{}</blockquote><p>{} {}</p></div><div class="sponsored"><p>{} {}</p></div><div id="comments"><div class="comment"><p>{} {}</p></div><div class="comment"><p>{}</p></div></div>',
    '<nav><a href="/x">Start</a><a href="/y">About</a></nav><main data-main><h1>{}</h1><p>{}</p><pre>x = 1</pre><p>{} {}</p><table><tr><th>{}</th><td>{}</td></tr></table></main><section class="newsletter"><h3>Newsletter</h3><p>{}</p><form><input><button>Subscribe</button></form></section><footer><ul><li><a href="/t">Terms</a></li></ul></footer>',
    '<div role="navigation"><ul><li><a href="/1">{}</a></li><li><a href="/2">{}</a></li></ul></div><div class="banner ad">{} {}</div><div><div class="text" data-main><h2>{}</h2><p>{} {} {}</p><p>{}</p><p>{} {}</p></div><div class="share">Share this</div></div><div class="bottom"><p>Copyright {}</p></div>',
    '<div class="notice">{}</div><article data-main><header><h1>{}</h1></header><p>{} {}</p><figure><figcaption>{}</figcaption></figure><p>{} {} {}</p></article><section id="reader-comments"><h2>3 comments</h2><article class="comment"><p>{} {}</p></article><article class="comment"><p>{}</p></article></section><aside><p>{}</p></aside><footer><p>{}</p></footer>',
    '<article data-main><h1>{}</h1><p>{}</p></article>',
    '<div class="breadcrumb"><a href="/">Home</a> &gt; <a href="/s">Section</a></div><div id="main" data-main><h1>{}</h1>{} {}<p>{}</p>{}</div><div class="widget"><h4>{}</h4><a href="/w">{}</a></div><div class="popup"><p>Sign up today. {}</p></div>',
)
#: Words of the sentences, short and long ones alike.
WORDS = "the a of in river and winter market people found that old station opened after years morning garden water small house they built long road with stone".split()
