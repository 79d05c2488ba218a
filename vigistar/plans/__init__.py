"""Jobs: cleansing, warehouse loads, reports, analyses and audits."""
