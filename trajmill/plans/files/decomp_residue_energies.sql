-- uses: binding_section_lines
SELECT target, hit, line_no, raw_residue,
       concat(string_split(raw_residue, ':')[-2], string_split(raw_residue, ':')[-1]) AS residue, energy, std_error
FROM binding_section_lines WHERE kind = 'residue'
