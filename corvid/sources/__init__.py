"""Readers and writers: text lines, key/value text, adjacency lists, points, documents,
images, model tables and the wide-column cell store."""
