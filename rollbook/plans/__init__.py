"""The two retrospective report pipelines and their stages."""
