"""The files of the public site: downloadable reports and news feeds."""
