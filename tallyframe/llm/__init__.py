"""Operators that prepare text for language-model training: personal data,
near copies, language-model scores, packing, languages, quality and web pages."""
