"""Jobs on `leads`, a college's weekly exports of prospective students."""
