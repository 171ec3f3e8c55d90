"""DataFrame-to-DataFrame operators of the news, ranking, forum and report stages."""
