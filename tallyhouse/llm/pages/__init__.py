"""Main-text extraction for web pages: score DOM nodes with boosted trees, then decode over the DOM hierarchy."""
