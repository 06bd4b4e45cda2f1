"""Column expressions and per-record helpers: page names, hrefs and markup."""
