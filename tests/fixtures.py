"""Hand-made log lines. All addresses, paths and agents are made up for the tests."""

SAMPLE = (
    '198.51.100.23 - - [07/Apr/2021:15:22:08 +0000] "GET /menu/spring.html HTTP/2.0" 200 4821 '
    '"https://shop.example/offers?week=14" "Mozilla/5.0 (X11; Linux x86_64; rv:87.0) Gecko/20100101 Firefox/87.0"'
)

# Edge cases: E09 ends in two spaces, E12 is empty.
EDGE = [
    '10.0.0.1 - - [07/Apr/2021:06:00:00 +0000] "GET /brewing HTTP/1.1" 200 100 "http://a.example/x" "Mozilla/5.0 (X11; Linux)"',
    '10.0.0.1 - - [07/Apr/2021:06:59:59 +0000] "GET /brewing HTTP/1.1" 304 - "-" "curl/7.29.0"',
    '10.0.0.2 id7 alice [07/Apr/2021:07:00:00 +0800] "GET /brewing HTTP/1.1" 399 1 "https://a.example:8443/y" "Mozilla/5.0 (Macintosh)"',
    '10.0.0.3 - - [07/Apr/2021:07:10:00 +0000] "GET /brewing HTTP/1.1" 400 0 "https://a.example" "-"',
    '10.0.0.1 - - [07/Apr/2021:07:20:00 +0000] "POST /green-tea/ HTTP/1.1" 200 5 "http://b.example?q=1" "Mozilla/4.0 (compatible)"',
    '10.0.0.4 - - [08/Apr/2021:06:00:00 +0000] "GET /teapots/care/ HTTP/1.1" 200 5 "android-app://com.x/" "curl/7.29.0"',
    '10.0.0.5 - - [08/Apr/2021:06:01:00 +0000] "GET /brewing/ HTTP/1.1" 200 5 "/local/page" "curl/7.29.0"',
    '10.0.0.6 - - [08/Apr/2021:06:02:00 +0000] "GET /brewing?x=1 HTTP/1.1" 200 5 "HTTP://A.example/" "curl/7.29.0"',
    '10.0.0.7 - - [08/Apr/2021:06:03:00 +0000] "GET /brewing HTTP/1.1" 200 5 "-"  ',
    '10.0.0.8 - - [08/Apr/2021:06:04:00 +0000] "-" 400 0 "-" "-"',
    '10.0.0.9 - - [08/Apr/2021:06:05:00 +0000] "GET /brewing HTTP/1.1" 200 5',
    "",
]

# Lines a strict reader cannot read: a space in the path, a doubled
# space before the time, an unreadable time, an impossible date.
BAD = [
    '10.0.1.1 - - [07/Apr/2021:06:00:00 +0000] "GET /a b HTTP/1.1" 200 5 "-" "curl/7.29.0"',
    '10.0.1.2 - -  [07/Apr/2021:06:00:00 +0000] "GET /brewing HTTP/1.1" 200 5 "-" "curl/7.29.0"',
    '10.0.1.3 - - [not-a-date +0000] "GET /brewing HTTP/1.1" 200 5 "-" "curl/7.29.0"',
    '10.0.1.4 - - [31/Apr/2021:06:00:00 +0000] "GET /brewing HTTP/1.1" 200 5 "-" "curl/7.29.0"',
]
