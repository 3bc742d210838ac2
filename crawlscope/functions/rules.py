"""Default rule tables of the site.

Every list here is data: the classification, filtering and categorisation
operators take these as default arguments, and callers may pass their own.
The values are the site's published rules (MIT-licensed source, see README),
kept in their original priority order because several operators apply the
first matching entry.
"""

from __future__ import annotations

from dataclasses import dataclass

# AI crawler user-agent rules, in priority order: (lower-case substring, label).
# The first substring contained in the lower-cased agent decides the label.
AI_BOT_RULES: tuple[tuple[str, str], ...] = (
    ("gptbot", "GPTBot"),
    ("oai-searchbot", "OAI-SearchBot"),
    ("chatgpt-user", "ChatGPT-User"),
    ("claudebot", "ClaudeBot"),
    ("claude-searchbot", "Claude-SearchBot"),
    ("claude-user", "Claude-User"),
    ("google-extended", "Google-Extended"),
    ("google-inspectiontool", "Google-InspectionTool"),
    ("googlebot", "Googlebot"),
    ("bingbot", "Bingbot"),
    ("perplexitybot", "PerplexityBot"),
    ("ccbot", "CCBot"),
    ("bytespider", "Bytespider"),
    ("youbot", "YouBot"),
    ("diffbot", "Diffbot"),
    ("cohere-ai", "cohere-ai"),
    ("meta-externalagent", "Meta-ExternalAgent"),
    ("applebot-extended", "Applebot-Extended"),
    ("amazonbot", "Amazonbot"),
)

# Tokens naming crawlers, HTTP clients and headless browsers; matched as
# case-insensitive substrings of the agent to flag non-AI automation.
OTHER_BOT_TOKENS: tuple[str, ...] = (
    "bot", "crawler", "spider", "slurp", "scrapy", "curl", "wget", "python",
    "go-http-client", "httpx", "aiohttp", "okhttp", "libwww", "java/",
    "node-fetch", "axios", "headless", "phantomjs", "selenium", "playwright",
    "puppeteer", "facebookexternalhit",
)

# A real browser that calls itself "Mozilla/" carries one of these tags
# (case-insensitive); an agent with the prefix but none of them is automation.
BROWSER_TAG_REGEX = r"(?i)(Chrome|Firefox|Safari/[\d.]+|Edg|OPR|Trident|Version/[\d.]+)"
BROWSER_PREFIX = "Mozilla/"


@dataclass(frozen=True)
class RegexRule:
    """One regular expression over a request path; `ignore_case` scopes the flag."""

    pattern: str
    ignore_case: bool = True


# Scanner-probe rules applied to the path (query excluded) before logging.
# Written with `$` as end of path; the operators translate it to `\z` so that
# a trailing newline does not count as the end.
PROBE_PATH_RULES: tuple[RegexRule, ...] = (
    RegexRule(r"\.(env|aws|git)"),
    RegexRule(r"/credentials", ignore_case=False),
    RegexRule(r"/wp[-/]"),
    RegexRule(r"/(wordpress|blog)/"),
    RegexRule(r"xmlrpc\.php", ignore_case=False),
    RegexRule(r"^//"),
    RegexRule(r"\.(php|asp|aspx|jsp|cgi)($|/)"),
    RegexRule(r"\.(js|css|jsx|tsx)$"),
    RegexRule(r"\.(config|conf|ini|yml|yaml)$"),
    RegexRule(r"/_environment"),
    RegexRule(r"^/(www|uat|tmp|test|staging|webroot|webmail)/"),
    RegexRule(r"/phpinfo"),
    RegexRule(r"/info(\.|$|/)"),
    RegexRule(r"/_profiler/"),
    RegexRule(r"\.(php|asp|aspx|jsp|cgi)\.(bak|old|save|orig)$"),
    RegexRule(r"\.(php|asp|aspx|jsp|cgi)~$"),
    RegexRule(r"^/(graphql|api)(/|$)"),
    RegexRule(r"\.map$"),
    RegexRule(r"\.(ts|toml)$"),
    RegexRule(r"/\.dev\.vars"),
    RegexRule(r"^/env\."),
    RegexRule(
        r"^/(package(-lock)?\.json|wrangler\.toml|tsconfig\.json|firebase\.json|vercel\.json"
        r"|asset-manifest\.json|manifest\.json|composer\.json)$"
    ),
    RegexRule(r"^/(queries|schema)/"),
    RegexRule(r"\.(mjs|cjs)$"),
    RegexRule(r"^/\.npmrc"),
    RegexRule(r"^/actuator(/|$)"),
    RegexRule(
        r"^/\.well-known/(apple-app-site-association|assetlinks\.json"
        r"|oauth-authorization-server|openid-configuration)"
    ),
    RegexRule(
        r"^/(api-docs|asyncapi\.json|postman\.json|build-manifest\.json|_payload\.json"
        r"|__manifest|_app/version\.json)$"
    ),
    RegexRule(r"^/(query|__query)$"),
)

# Query keys that scanners use to coax debug output; matched as whole keys.
PROBE_QUERY_KEYS: tuple[str, ...] = ("phpinfo", "xdebug", "debug", "cmd", "shell", "eval")

# Path prefixes the site never logs (the admin area and static assets).
UNLOGGED_PREFIXES: tuple[str, ...] = ("/admin/", "/static/")

# Retired document paths and their permanent new location (one hop).
REDIRECTS: tuple[tuple[str, str], ...] = (
    ("/docs/craft-axes.md", "/docs/growth-to-100.md"),
    ("/docs/failed-experiments.md", "/docs/growth-to-100.md"),
    ("/docs/reply-activity-drives-growth.md", "/docs/growth-to-100.md"),
    ("/docs/x-algorithm-reverse-engineered.md", "/docs/growth-to-100.md"),
    ("/docs/learning-loop.md", "/docs/weekly-review-template.md"),
    ("/docs/principles.md", "/docs/weekly-review-template.md"),
    ("/docs/comparison.md", "/docs/weekly-review-template.md"),
    ("/docs/system-overview.md", "/about.md"),
    ("/docs/geo-learnings.md", "/about.md"),
    ("/docs/geo-learnings-2.md", "/about.md"),
    ("/llms-full.txt", "/llms.txt"),
)

SECURITY_TXT_PATH = "/.well-known/security.txt"

# Report-time scanner denylist over path plus query: exact values, then
# SQL LIKE patterns ('%' any run, '_' any one character, ASCII case ignored).
# It deliberately differs from PROBE_PATH_RULES.
SCANNER_NOISE_EXACT: tuple[str, ...] = ("/api", "/query")
SCANNER_NOISE_LIKE: tuple[str, ...] = (
    "%.env%", "%.aws%", "%.git%", "%/credentials%", "%/wp-%", "%/wp/%",
    "%/wordpress/%", "%/blog/%", "%xmlrpc.php%", "//%", "%.php%", "%.asp%",
    "%.aspx%", "%.jsp%", "%.cgi%", "%.js%", "%.css%", "%.jsx%", "%.tsx%",
    "%.config%", "%.conf%", "%.ini%", "%.yml%", "%.yaml%", "%/_environment%",
    "/www/%", "/uat/%", "/tmp/%", "/test/%", "/staging/%", "/webroot/%",
    "/webmail/%", "%/phpinfo%", "%/info", "%/info.%", "%/info/%", "%/info?%",
    "%/_profiler/%", "/graphql%", "/api/%", "/api?%", "%.map", "%.map?%",
    "%.toml%", "/env.%", "%.dev.vars%", "/package%", "/wrangler%", "/tsconfig%",
    "/firebase.json%", "/vercel.json%", "/asset-manifest%", "/manifest.json%",
    "/composer.json%", "/queries/%", "/schema/%", "%.mjs%", "%.cjs%",
    "/.npmrc%", "/actuator%", "/.well-known/apple-app-site%",
    "/.well-known/assetlinks%", "/.well-known/oauth-%", "/.well-known/openid-%",
    "/api-docs%", "/asyncapi.json%", "/postman.json%", "/build-manifest.json%",
    "/_payload.json%", "/__manifest%", "/_app/version.json%", "/query?%",
    "/__query%",
)

# Published content pages: '/' exactly, or these LIKE patterns (ASCII case
# ignored). The weekly definition leaves out query-bearing llms files.
CONTENT_EXACT: tuple[str, ...] = ("/",)
CONTENT_LIKE_FULL: tuple[str, ...] = ("%.md", "%.md?%", "/llms%.txt", "/llms%.txt?%")
CONTENT_LIKE_WEEKLY: tuple[str, ...] = ("%.md", "%.md?%", "/llms%.txt")

# Crawler polling files; every other crawler hit is a content fetch.
POLLING_PATHS: tuple[str, ...] = ("/robots.txt", "/sitemap.xml")

# Google crawler tokens that older rows carry without a stored label, in the
# order used to recover the label.
GOOGLE_CRAWLER_RULES: tuple[tuple[str, str], ...] = (
    ("google-extended", "Google-Extended"),
    ("google-inspectiontool", "Google-InspectionTool"),
    ("googlebot", "Googlebot"),
)
RECLASSIFIED_SUFFIX = " (reclassified)"

# Referrer categories: (category, exact hosts, LIKE patterns), first match wins.
# A NULL host is 'direct'; anything unmatched is 'other'.
REFERRER_RULES: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...] = (
    ("ai_search", (), (
        "%chatgpt.com", "%chat.openai.com", "%claude.ai", "%perplexity.ai",
        "%gemini.google.com", "%copilot.microsoft.com", "%bing.com/chat",
        "%you.com", "%phind.com", "%kagi.com",
    )),
    ("search", (), ("%google.%", "%bing.com", "%duckduckgo.com", "%yahoo.co.jp", "%yandex.%")),
    ("social", ("t.co",), (
        "%x.com", "%twitter.com", "%note.com", "%zenn.dev", "%qiita.com",
        "%hatena.ne.jp", "%hatenablog.com", "%facebook.com", "%linkedin.com",
        "%reddit.com",
    )),
    ("internal", (), ("%pages.dev",)),
)
# Display order of the referrer report (differs from the match order).
REFERRER_DISPLAY_ORDER: tuple[str, ...] = ("ai_search", "social", "search", "other", "direct", "internal")

# Paths the site publishes on purpose; a 200 for anything else is an exposure.
EXPOSURE_ALLOW_EXACT: tuple[str, ...] = (
    "/", "/robots.txt", "/sitemap.xml", "/llms.txt", "/LICENSE", "/DEPLOYMENT.md",
    "/index.md", "/.well-known/security.txt",
)
EXPOSURE_ALLOW_LIKE: tuple[str, ...] = ("/docs/%", "/index.md?%", "/DEPLOYMENT.md?%", "/LICENSE?%")

# Migration instant: rows logged before it carry no status and no other-bot flag.
MIGRATION_INSTANT = "2026-07-06 14:39:00"

# Admin report parameters.
DEFAULT_LIMIT = 50
MAX_LIMIT = 1000
MAX_DAYS = 365
