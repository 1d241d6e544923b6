"""End-to-end jobs from input files to saved collections, and failure recovery drills."""
