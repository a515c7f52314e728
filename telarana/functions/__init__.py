"""Column functions: URL parts, whitespace stripping, charset decoding, HTML
tokenising and the Spanish text analyser."""
