"""Steps that turn a raw document corpus into training data: language
identification, near-duplicate and benchmark removal, scans for secrets,
licences and toxic text, quality scoring, main-text extraction, nearest
neighbours and sequence packing. ``queries`` applies each to a folder of
tables."""
